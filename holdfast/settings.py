"""Constants and defaults shared by all pipeline stages."""

SEED = 42

TRAIN, VAL, TEST = STUDY_GROUPS = ("train", "val", "test")

# CLV horizon and retention reporting horizons, in months.
VALUE_HORIZON = 6
REPORT_HORIZONS = (6, 12, 18)
# Stored curves hold the survival probability for each month from 0 to this one, inclusive.
MAX_CURVE_MONTH = 72

# Supported uplift models and each learner's weight in the ensemble.
UPLIFT_MODELS = ("s_learner", "dr_learner", "ensemble")
ENSEMBLE_WEIGHTS = {"s_learner": 0.3, "dr_learner": 0.7}

# Propensity scores outside these bounds give unstable inverse propensity weights.
PROPENSITY_BOUNDS = (0.05, 0.95)

# Campaign budget and cost per offer, in dollars. Segments can override the cost.
DEFAULT_BUDGET = 7500
FLAT_COST = 5.0
