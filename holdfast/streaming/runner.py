"""Run a streaming query and publish each micro-batch exactly once as an output version."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdfast.session import is_local_mode
from holdfast.sources.folders import Folder
from holdfast.sources.versions import VersionStore

_SETTINGS_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger options for a streaming query.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch.
        every: Processing-time trigger interval, such as "5 minutes". If unset, the query processes
            all available data and stops; the next run with the same output resumes from there.
    """

    files_per_batch: int = 1000
    every: str | None = None


def _run_stream(
    spark: SparkSession, writer: DataStreamWriter, root: Folder, options: StreamOptions
) -> None:
    """Run a streaming query until it terminates, checkpointing under `root`."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", (root / "_checkpoint").path).trigger(
        **trigger
    )
    settings = {}
    if is_local_mode(spark):
        # Limit the partition count, since every partition of every batch writes its own files.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config on start, so the original can be restored immediately.
    with _temporary_conf_defaults(spark, settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def publish_batches(
    stream: DataFrame,
    versions: VersionStore,
    write_batch: Callable[[Folder, DataFrame], object],
    options: StreamOptions,
) -> None:
    """Publish one version per micro-batch, written by `write_batch` and numbered by batch id.

    All of a batch's tables are committed atomically. Writes are idempotent: a batch replayed after
    a restart is skipped if its version is already published.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id >= versions.next_number():
            with versions.publish(batch_id) as staging_dir:
                write_batch(staging_dir, batch)

    _run_stream(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch),
        versions.root,
        options,
    )
