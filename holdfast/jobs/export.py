"""Export the results of a retention run as a directory of input tables.

This lets the dashboard job, the requests job and all built-in queries run on the user's own
models in the same way as on externally supplied scores.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, current_timestamp, lit, when, xxhash64

from holdfast.jobs.prepare import load_features
from holdfast.models.hazards import HazardModel
from holdfast.operators.reshaping import stack_variants
from holdfast.operators.scores import SCORE_COLUMNS
from holdfast.session import run_concurrently
from holdfast.settings import MAX_CURVE_MONTH
from holdfast.sources.folders import Folder
from holdfast.sources.schemas import TABLE_SCHEMAS
from holdfast.sources.versions import latest, publish


def export_tables(
    spark: SparkSession, retention: str, output: str | None = None
) -> str:
    """Publish input tables built from the run at `retention` and return their directory path.

    `uplift_backtest` is included only if the run was trained on a synthetic treatment effect.
    """
    prepare_output, value_output, uplift_output = (
        latest(
            spark, (Folder(spark, retention) / stage).path, f"output of stage {stage}"
        )
        for stage in ("prepare", "value", "uplift")
    )
    subscribers = load_features(prepare_output).rows
    cox = HazardModel.load(value_output / "cox")
    churn = when(col("churned") == 1, "Yes").otherwise("No")
    curve = array(
        *(cox.survival(month, col("risk")) for month in range(MAX_CURVE_MONTH + 1))
    )
    tables = {
        "subscribers": subscribers.withColumn("churn", churn),
        "hazard_terms": cox.to_table(spark),
        "survival_backtest": subscribers.withColumn("risk", cox.risk()).withColumn(
            "curve", curve
        ),
        "clv_scores": (value_output / "scores").read_table("value scores"),
        "uplift_scores": _score_log(
            (uplift_output / "customer_scores").read_table("uplift scores")
        ),
    }
    cases = (uplift_output / "cases").read_table("scored cases")
    tables["offer_outcomes"] = cases
    if "true_uplift" in cases.columns:
        tables["uplift_backtest"] = cases.withColumn(
            "propensity", col("raw_propensity")
        )

    with publish(spark, output) as folder:
        run_concurrently(
            spark, *(partial(_write_table, folder, *table) for table in tables.items())
        )
    return folder.path


def _score_log(scores: DataFrame) -> DataFrame:
    now = current_timestamp()
    unpivoted = scores.select(
        "customer_id", stack_variants("model_name", "tau_hat", SCORE_COLUMNS)
    )
    return unpivoted.withColumns(
        {
            "score_id": xxhash64("customer_id", "model_name"),
            "scored_at": now,
            "received_at": now,
        }
    )


def _write_table(folder: Folder, name: str, rows: DataFrame) -> None:
    """Write the rows using the table's declared schema, filling missing columns with null."""
    columns = [
        (col(column) if column in rows.columns else lit(None))
        .cast(data_type)
        .alias(column)
        for column, data_type in TABLE_SCHEMAS[name].columns.items()
    ]
    (folder / f"{name}.parquet").write_table(rows.select(columns))
