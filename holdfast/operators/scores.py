"""Current uplift scores from the scoring service's log.

Only a customer's latest score is used. If it is not finite, the score is null. There is no fallback
to an older score, which may be stale.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    floor,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    max_by,
    unix_seconds,
    when,
)

from holdfast.errors import validate_choices
from holdfast.functions.numeric import ColumnOrName, column, finite_or_null
from holdfast.operators.reshaping import stack_variants
from holdfast.settings import ENSEMBLE_WEIGHTS, UPLIFT_MODELS

# Sort columns that determine the latest score per customer and model.
SCORE_ORDER = ("scored_at", "score_id")
SCORE_COLUMNS = {"s_learner": "s_score", "dr_learner": "dr_score"}

_SECONDS_PER_WEEK = 7 * 86_400
_DAYS_FROM_EPOCH_TO_MONDAY = 4
# 2^14 HyperLogLog registers estimate distinct customers with about 0.8% relative error.
_SKETCH_BITS = 14


def blend_scores(
    scores: Mapping[str, ColumnOrName] = SCORE_COLUMNS,
    weights: Mapping[str, float] = ENSEMBLE_WEIGHTS,
) -> Column:
    """Return the weighted mean of the model scores, or null if any score is null."""
    total_weight = sum(weights.values())
    return sum(
        weight / total_weight * column(scores[name]) for name, weight in weights.items()
    )


def model_scores() -> dict[str, Column]:
    """Map each model, including the ensemble, to an expression over `s_score` and `dr_score`."""
    return {name: col(score_col) for name, score_col in SCORE_COLUMNS.items()} | {
        "ensemble": blend_scores()
    }


def _recency_key() -> Column:
    """Encode `SCORE_ORDER` as one fixed-width number, so Spark can aggregate without sorting."""
    return expr(
        f"CAST(unix_micros(scored_at) AS DECIMAL(18, 0)) * {2**64}BD + score_id"
    )


def latest_scores(log: DataFrame) -> DataFrame:
    """Return the latest row per customer and model. Idempotent and safe to apply incrementally."""
    return log.groupBy("customer_id", "model_name").agg(
        max_by("score_id", _recency_key()).alias("score_id"),
        *(
            finite_or_null(max_by(name, _recency_key())).alias(name)
            for name in ("tau_hat", "tau_se")
        ),
        F.max("scored_at").alias("scored_at"),
    )


def get_latest_learner_scores(log: DataFrame) -> DataFrame:
    """Return the latest `s_score` and `dr_score` for each customer scored by either learner."""
    model = col("model_name")
    recency = _recency_key()
    latest = [
        finite_or_null(max_by("tau_hat", when(model == name, recency))).alias(score_col)
        for name, score_col in SCORE_COLUMNS.items()
    ]
    return log.where(model.isin(*SCORE_COLUMNS)).groupBy("customer_id").agg(*latest)


def get_current_uplift(log: DataFrame, model: str) -> DataFrame:
    """Return a model's latest `tau_hat` and `tau_se` (null for the ensemble) per customer."""
    validate_choices("model", [model], UPLIFT_MODELS)
    if model == "ensemble":
        latest = get_latest_learner_scores(log).withColumns(
            {
                "tau_hat": finite_or_null(blend_scores()),
                "tau_se": lit(None).cast("double"),
            }
        )
        return latest.select("customer_id", "tau_hat", "tau_se")
    latest = [
        finite_or_null(max_by(name, _recency_key())).alias(name)
        for name in ("tau_hat", "tau_se")
    ]
    return log.where(col("model_name") == model).groupBy("customer_id").agg(*latest)


def unpivot_model_scores(
    df: DataFrame, id_cols: Sequence[str], score_col: str = "tau_hat"
) -> DataFrame:
    """Unpivot `s_score` and `dr_score` into one row per `model_name`, including the ensemble."""
    return df.select(*id_cols, stack_variants("model_name", score_col, model_scores()))


def aggregate_weekly_scores(scores: DataFrame) -> DataFrame:
    """Compute mergeable aggregates (counts, a sum and an HLL sketch) per model and UTC week."""
    seconds_since_first_monday = (
        unix_seconds("scored_at") - _DAYS_FROM_EPOCH_TO_MONDAY * 86_400
    )
    monday_epoch_day = (
        floor(seconds_since_first_monday / _SECONDS_PER_WEEK) * 7
        + _DAYS_FROM_EPOCH_TO_MONDAY
    )
    week_start = date_from_unix_date(monday_epoch_day.cast("int"))
    tau = finite_or_null("tau_hat")
    return scores.groupBy("model_name", week_start.alias("week_start")).agg(
        count("*").alias("scores"),
        count(tau).alias("usable"),
        count_if(tau < 0).alias("negative"),
        F.sum(tau).alias("total_tau"),
        hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
    )


def merge_weekly_aggregates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two outputs of `aggregate_weekly_scores`."""
    sums = (
        F.sum(name).alias(name)
        for name in ("scores", "usable", "negative", "total_tau")
    )
    customer_sketch = hll_union_agg("customers").alias("customers")
    return (
        left.unionByName(right)
        .groupBy("model_name", "week_start")
        .agg(*sums, customer_sketch)
    )


def summarise_weekly_activity(weekly_aggregates: DataFrame) -> DataFrame:
    """Derive score counts, mean uplift, negative share and reach from `aggregate_weekly_scores`."""
    return weekly_aggregates.selectExpr(
        "model_name",
        "week_start",
        "scores",
        "scores - usable AS bad_scores",
        "try_divide(total_tau, usable) AS mean_tau",
        "try_divide(100 * negative, usable) AS negative_pct",
        "hll_sketch_estimate(customers) AS approx_customers",
    )
