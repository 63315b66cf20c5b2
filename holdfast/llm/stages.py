"""Helpers that limit a job's Arrow batch size, Python worker memory and shuffle storage."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from holdfast.sources.scratch import materialise

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Spark's default 64 MB batch is held in several off-heap buffers, in both the JVM and Python.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Release memory that the worker's allocators retain from earlier tasks. Call within a task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def single_eval_udf(data_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Return an `arrow_udf` decorator for a function that must be evaluated only once per row.

    The UDF is marked nondeterministic. Otherwise Spark would push down filters on its result and
    evaluate it again in a second worker.
    """
    return lambda func: arrow_udf(func, data_type).asNondeterministic()


def pin_and_release(df: DataFrame) -> DataFrame:
    """Materialise `df` and delete its upstream shuffle files.

    Spark otherwise retains those files until the plan is garbage-collected.
    """
    materialised_df = materialise(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return materialised_df
