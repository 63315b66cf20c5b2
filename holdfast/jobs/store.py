"""The customer store: subscribers and their current scores, bucketed once for many campaigns.

Its tables have one row per key and are bucketed identically by customer. The published version is a
regular data directory, so campaigns and reports can read it and join the tables without a shuffle.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numeric import finite_or_null
from holdfast.operators import lines, scores
from holdfast.operators.summaries import join_summary, create_local_dataframe
from holdfast.plans.campaign import CAMPAIGN_INPUTS
from holdfast.session import run_concurrently
from holdfast.sources.buckets import BucketedTable, WantedKeys
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import resolve_output_folder, materialise
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import latest, publish

_KEY = "customer_id"


def customer_store_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write bucketed subscriber and score tables, and return uplift joined with value.

    Choose `buckets` so that each holds a few hundred megabytes; joins run one task per bucket.
    """
    store = _publish_store(TableCatalog(spark, data_dir), output, buckets)
    return _join_uplift_and_value(*(table.rows for table in _find_score_tables(store)))


def look_up_scores(
    spark: SparkSession, store: str, customers: DataFrame | Sequence[str]
) -> DataFrame:
    """Return the stored uplift and value of the given customers, reading only their buckets."""
    if not isinstance(customers, DataFrame):
        customers = create_local_dataframe(
            spark, ({_KEY: key} for key in customers), f"{_KEY} string"
        )
    lookup_keys = WantedKeys(customers.select(_KEY))
    tables = _find_score_tables(latest(spark, store, "customer store"))
    return _join_uplift_and_value(*(table.matching(lookup_keys) for table in tables))


def changed_customer_scores(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the stored, possibly stale scores of the customers in the latest export.

    `store` is the output path of a store job. If it is omitted, a store is built first.
    """
    tables = TableCatalog(spark, data_dir)
    if store is None:
        store = resolve_output_folder(spark, None).path
        _publish_store(tables, store)
    raw_lines = tables.lines()
    with_latest = join_summary(
        raw_lines, raw_lines.agg(F.max("exported_at").alias("newest"))
    )
    changed = lines.valid_records(with_latest.where("exported_at = newest"))
    return look_up_scores(spark, store, materialise(changed.select(_KEY)))


def _publish_store(
    tables: TableCatalog, output: str | None, buckets: int | None = None
) -> Folder:
    tables.require(CAMPAIGN_INPUTS)
    # Each table is deduplicated map-side before bucketing, so a hot key cannot skew a bucket.
    deduplicated = {
        "subscribers": tables.raw("subscribers").dropDuplicates([_KEY]),
        "uplift_scores": scores.latest_scores(tables.raw("uplift_scores")),
        "clv_scores": tables.raw("clv_scores").dropDuplicates([_KEY]),
    }
    with publish(tables.spark, output) as folder:
        writes = (
            partial(BucketedTable.write, folder / f"{name}.parquet", df, _KEY, buckets)
            for name, df in deduplicated.items()
        )
        run_concurrently(tables.spark, *writes)
    return folder


def _find_score_tables(store: Folder) -> list[BucketedTable]:
    names = ("uplift_scores", "clv_scores")
    return [
        BucketedTable.find((store / f"{n}.parquet").require(f"table {n}"))
        for n in names
    ]


def _join_uplift_and_value(uplift_df: DataFrame, value_df: DataFrame) -> DataFrame:
    """Inner join uplift and value, keeping customers with a value and either learner's score."""
    joined = scores.get_latest_learner_scores(uplift_df).join(value_df, _KEY)
    return joined.select(
        _KEY,
        "study_group",
        "s_score",
        "dr_score",
        scores.blend_scores().alias("tau_hat"),
        finite_or_null("predicted_clv").alias("clv"),
    )
