"""Churn risk from high-cardinality categorical columns, such as tariffs or product bundles.

Outputs: `model`, a `PipelineModel` with the imputation values, levels and coefficients; `features`,
each feature's name, coefficient and hazard ratio; and `scores`, partitioned by study group.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from holdfast.models.estimators import CoxRegression, SparseFeatures
from holdfast.models.features import SURVIVAL_EXCLUDED_COLUMNS
from holdfast.operators.preparation import filter_study_groups, targets
from holdfast.plans.inputs import KEYS
from holdfast.session import run_concurrently
from holdfast.settings import TRAIN
from holdfast.sources.folders import Folder
from holdfast.sources.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from holdfast.sources.scratch import materialise
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import latest, publish

RISK_NUMERIC_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if name not in SURVIVAL_EXCLUDED_COLUMNS
)


def wide_risk_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    categorical: Sequence[str] = CATEGORICAL_COLUMNS,
    numeric: Sequence[str] = RISK_NUMERIC_COLUMNS,
    penalty: float = 0.1,
) -> DataFrame:
    """Fit a Cox model with one-hot encoded categorical columns, and score all customers.

    Any column of the subscriber table can be a feature, except those that leak the target.
    """
    if leakage_columns := sorted(
        {"churn", *SURVIVAL_EXCLUDED_COLUMNS} & {*numeric, *categorical}
    ):
        raise ValueError(
            f"{', '.join(leakage_columns)} is what the model predicts, and no feature"
        )
    tables = TableCatalog(spark, data_dir)
    tables.require({"subscribers": (*KEYS, "tenure", "churn", *numeric, *categorical)})
    customers = tables.distinct(
        "subscribers", "study_group", *targets(), *numeric, *categorical
    )
    return fit_wide_risk(customers, categorical, numeric, penalty, output)


def fit_wide_risk(
    customers: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str] = RISK_NUMERIC_COLUMNS,
    penalty: float = 0.1,
    output: str | None = None,
) -> DataFrame:
    """Fit, publish and apply the model as `wide_risk_job` does, starting from a DataFrame.

    `customers` must have one row per customer with `study_group`, `duration` and `churned`.

    Returns each customer's `risk` from the reloaded model, and `unseen_levels`, the number of
    columns with a level not seen in training. If no training customer churned, every risk is 1.
    """
    spark = customers.sparkSession
    customers = materialise(customers)
    encoder = SparseFeatures(
        numericCols=list(numeric), categoricalCols=list(categorical)
    )
    pipeline = Pipeline(stages=[encoder, CoxRegression(regParam=penalty)])
    fitted = pipeline.fit(filter_study_groups(customers, TRAIN))
    with publish(spark, output) as folder:
        fitted.write().session(spark).save((folder / "model").path)
        model = _load_model(folder)
        scored = model.transform(customers).select(*KEYS, "risk", "unseen_levels")
        scores, _ = run_concurrently(
            spark,
            lambda: (folder / "scores").write_table(scored, ["study_group"]),
            lambda: (folder / "features").write_table(feature_effects(spark, model)),
        )
    return scores


def load_wide_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the latest published model. Use its `transform` method to score new customers."""
    return _load_model(latest(spark, output, "saved wide risk model"))


def feature_effects(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the coefficient and hazard ratio of each feature with nonzero training variance."""
    encoder, cox = (stage.fitted for stage in model.stages)
    effects = encoder.features().join(
        cox.table(spark).where("train_sd > 0"), "feature_index"
    )
    return effects.select(
        "feature", "source_column", "level", "coefficient", "hazard_ratio", "train_mean"
    )


def _load_model(folder: Folder) -> PipelineModel:
    model_folder = (folder / "model").require("saved wide risk model")
    return PipelineModel.read().session(folder.spark).load(model_folder.path)
