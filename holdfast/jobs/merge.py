"""Upsert weekly CSV batches into the subscriber table.

Each run publishes a new table version, along with a `quarantine` table of the batch's invalid rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from holdfast.operators import lines
from holdfast.session import run_concurrently
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import SUBSCRIBER_FIELDS
from holdfast.sources.scratch import resolve_output_folder
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import VersionStore


def subscriber_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = "subscriber_lines",
) -> DataFrame:
    """Upsert a batch into the stored table and return the table with each row's `origin`.

    The first run is seeded from the `subscribers` table. A customer's latest valid record
    overwrites all their fields and rows are never deleted, so merges are idempotent and batches
    can be applied in any order.
    """
    catalog = TableCatalog(spark, data_dir)
    table = KeyedTable(
        VersionStore(resolve_output_folder(spark, output)), _get_latest_per_customer
    )
    raw_lines = catalog.lines(source)
    changes = lines.valid_records(raw_lines).withColumns(
        {"study_group": lit(None).cast("string"), "was_subscriber": lit(False)}
    )
    if not table.versions.all():
        initial_snapshot = catalog.raw("subscribers").select(
            *SUBSCRIBER_FIELDS, "study_group", lit(True).alias("was_subscriber")
        )
        changes = changes.unionByName(initial_snapshot, allowMissingColumns=True)

    with table.versions.publish() as staging_folder:
        run_concurrently(
            spark,
            lambda: table.upsert(staging_folder, changes),
            lambda: (staging_folder / "quarantine").write_table(
                lines.quarantined(raw_lines)
            ),
        )
    origin = (
        when(isnull("line_id"), "kept")
        .when(col("was_subscriber"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(
        *SUBSCRIBER_FIELDS, "study_group", origin.alias("origin"), "line_id"
    )


def _get_latest_per_customer(rows: DataFrame) -> DataFrame:
    """Return the latest record for each customer.

    Initial snapshot rows have no export timestamp, so any CSV record takes precedence. Only
    snapshot rows have a study group, so it is aggregated separately.
    """
    fields = [name for name in SUBSCRIBER_FIELDS if name != "customer_id"]
    merged = rows.groupBy("customer_id").agg(
        F.max(struct(*lines.LINE_ORDER, *fields)).alias("newest"),
        F.max("study_group").alias("study_group"),
        F.max("was_subscriber").alias("was_subscriber"),
    )
    return merged.select("customer_id", "newest.*", "study_group", "was_subscriber")
