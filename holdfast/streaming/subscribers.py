"""Streaming jobs over subscriber CSV lines, deduplicated however late a line is redelivered."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import lines
from holdfast.plans.inputs import load_churn_model
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import resolve_output_folder
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import VersionStore
from holdfast.streaming.repeats import publish_deduplicated_batches
from holdfast.streaming.runner import StreamOptions


def stream_validate_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append valid lines to `records` and invalid ones to `quarantine`; return counts per file."""
    versions = VersionStore(resolve_output_folder(spark, output))
    raw_lines = TableCatalog(spark, data_dir).stream(
        "subscriber_lines", pace.files_per_batch
    )

    def read_latest_counts() -> DataFrame:
        return (versions.latest("table counts") / "counts").read_table("table counts")

    def write_batch(staging_dir: Folder, batch: DataFrame) -> None:
        records = (staging_dir / "records").write_table(
            lines.valid_records(batch, "file_name")
        )
        (staging_dir / "quarantine").write_table(lines.quarantined(batch))
        counts = lines.count_verdicts(batch, records)
        if versions.next_number():
            counts = lines.add_counts(counts, read_latest_counts())
        (staging_dir / "counts").write_table(counts)

    publish_deduplicated_batches(raw_lines, "line_id", versions, write_batch, pace)
    return lines.delivery_report(read_latest_counts())


def stream_risk_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Score valid lines with the stored churn model, append to `risks`, and return that table."""
    tables = TableCatalog(spark, data_dir)
    versions = VersionStore(resolve_output_folder(spark, output))
    model = load_churn_model(tables)
    raw_lines = tables.stream("subscriber_lines", pace.files_per_batch)
    scored = lines.valid_records(raw_lines).select(
        "line_id", "customer_id", "exported_at", model.risk().alias("risk")
    )

    def write_batch(staging_dir: Folder, risks: DataFrame) -> None:
        (staging_dir / "risks").write_table(risks)

    publish_deduplicated_batches(scored, "line_id", versions, write_batch, pace)
    return versions.appended("risks")
