"""Build the dashboard's customer data. Output: `customers`, partitioned by study group and model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.functions.numeric import finite_or_null
from holdfast.operators import candidates, scores
from holdfast.plans.inputs import KEYS, load_customer_values
from holdfast.settings import FLAT_COST
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import publish

log = logging.getLogger(__name__)


def dashboard_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cost: float = FLAT_COST,
) -> DataFrame:
    """Return one row per subscriber and model, with CLV, uplift and net value at a flat offer cost.

    The dashboard must load before any model has run, so a missing score table logs a warning and
    defaults its scores to zero instead of raising.
    """
    catalog = TableCatalog(spark, data_dir)
    catalog.require({"subscribers": KEYS})
    customers = catalog.distinct("subscribers", "study_group")

    if catalog.has("clv_scores"):
        customers = customers.join(load_customer_values(catalog), "customer_id", "left")
    else:
        log.warning("table clv_scores is missing; every customer's value is shown as 0")
        customers = customers.withColumn("clv", lit(0.0))

    if catalog.has("uplift_scores"):
        latest_scores = scores.get_latest_learner_scores(catalog.raw("uplift_scores"))
        customers = customers.join(latest_scores, "customer_id", "left")
    else:
        log.warning(
            "table uplift_scores is missing; every customer's uplift is shown as 0"
        )
        customers = customers.withColumns(
            dict.fromkeys(scores.SCORE_COLUMNS.values(), lit(0.0))
        )

    if catalog.has("uplift_backtest"):
        ground_truth = catalog.distinct("uplift_backtest", "true_uplift")
        customers = customers.join(ground_truth, "customer_id", "left")
    else:
        customers = customers.withColumn("true_uplift", lit(None).cast("double"))

    enriched = scores.unpivot_model_scores(
        customers, [*KEYS, "clv", "true_uplift"]
    ).select(
        "customer_id",
        "model_name",
        "study_group",
        "clv",
        finite_or_null("tau_hat").alias("tau_hat"),
        finite_or_null("true_uplift").alias("true_uplift"),
        lit("Generic").alias("segment"),
    )
    with publish(spark, output) as folder:
        priced = candidates.price_at_flat_cost(enriched, cost)
        return (folder / "customers").write_table(priced, ["study_group", "model_name"])
