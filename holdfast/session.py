"""Spark session setup and concurrent job submission."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 12


def start_session(
    name: str = "holdfast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The deployment sets the master, memory and shuffle partitions."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Each Arrow batch sent to Python occupies several buffers, all outside the executor heap.
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
        # The jobs build hundreds of query plans, so reduce planning and codegen overhead.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before any error is raised, so no write can race with cleanup.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
