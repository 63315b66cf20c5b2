"""Shared utilities for iterative fitting: cached training sets and distributed array sums."""

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod

from holdfast.errors import InvalidDataError
from holdfast.functions.draws import seeded_hash
from holdfast.models.features import Feature, as_matrix, feature_array, source_columns
from holdfast.settings import SEED

# Each task adds overhead to every pass, and each partition is cached as a whole.
_MIN_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 1_000_000
_ROWS_PER_CHUNK = 20_000
_VALUES_PER_BLOCK = 8_192
# A fit makes hundreds of passes, so limit how many values each collects beyond the result size.
# Above this limit, the partial sums are merged on the cluster first.
MAX_COLLECTED_VALUES = 125_000
_MAX_SUM_VALUES = 50_000_000


class TrainingSet(NamedTuple):
    """A training DataFrame with its row count and partition count."""

    rows: DataFrame
    size: int
    tasks: int


def compute_num_tasks(
    num_rows: int, min_rows_per_task: int = _MIN_ROWS_PER_TASK
) -> int:
    """Scale the task count with the square root of the row count, capping the rows per task."""
    return math.ceil(
        max(num_rows / _MAX_ROWS_PER_TASK, math.sqrt(num_rows / min_rows_per_task))
    )


def repartition_deterministically(train: DataFrame, keys: Sequence[str]) -> TrainingSet:
    """Repartition evenly and sort within partitions, based only on the unique `keys`.

    This makes per-partition sampling reproducible regardless of input order or cluster, including
    when a lost partition is recomputed.
    """
    num_rows = train.count()
    if num_rows == 0:
        raise InvalidDataError("there are no training rows to learn from")
    num_tasks = compute_num_tasks(num_rows)
    return TrainingSet(
        train.repartition(num_tasks, *keys).sortWithinPartitions(*keys),
        num_rows,
        num_tasks,
    )


@contextmanager
def training_set(
    train: DataFrame, features: Sequence[Feature], *columns: str
) -> Iterator[TrainingSet]:
    """Yield `columns` and the feature array `x`, partitioned and cached for repeated passes.

    The features' source columns are cached instead of the array because they are much smaller.
    Lost cache partitions are recomputed.
    """
    required_cols = dict.fromkeys([*columns, *source_columns(features)])
    data = repartition_deterministically(
        train.select("customer_id", *required_cols), ["customer_id"]
    )
    cached_df = data.rows.drop("customer_id").persist()
    try:
        yield data._replace(
            rows=cached_df.select(*columns, feature_array(features).alias("x"))
        )
    finally:
        cached_df.unpersist()


def random_fold(salt: str, num_folds: int, seed: int = SEED) -> Column:
    """Assign each customer a deterministic, 0-based `fold`."""
    return (
        pmod(seeded_hash(salt, "customer_id", seed=seed), num_folds)
        .cast("int")
        .alias("fold")
    )


def validate_fold_counts(df: DataFrame, num_folds: int) -> dict[int, int]:
    """Return the row count per `fold`, raising if any fold is empty."""
    fold_counts = dict(df.groupBy("fold").count().collect())
    if len(fold_counts) < num_folds:
        raise InvalidDataError(
            f"there are too few training rows to fill {num_folds} folds"
        )
    return fold_counts


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to amortise the overhead of array operations. Runs on executors."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_CHUNK:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def encode_outcomes(batch: pa.RecordBatch, event_times: Sequence[float]) -> np.ndarray:
    """Encode each row as 2 * (number of event times at risk) + event flag. Runs on executors."""
    time_idx = np.searchsorted(event_times, batch["duration"].to_numpy(), side="right")
    return 2 * time_idx + (batch["churned"].to_numpy() == 1)


def add_up(
    data: TrainingSet,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `batch_fn` over all batches in one pass, returning an array of the given `shape`."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(map(batch_fn, coalesce_batches(batches)), np.zeros(shape))

    return sum_over_partitions(data.rows, data.tasks, aggregate_partition, shape)


def sum_over_partitions(
    df: DataFrame,
    num_tasks: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `partition_fn` to each partition and sum the resulting arrays in one pass."""
    if math.prod(shape) > _MAX_SUM_VALUES:
        raise InvalidDataError(
            f"too many levels or durations for sums of shape {shape}; the sparse models take more"
        )

    merge_on_driver = (num_tasks - 1) * math.prod(shape) < MAX_COLLECTED_VALUES

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = partition_fn(batches).ravel()
        starts = range(0, len(total), _VALUES_PER_BLOCK)
        blocks = [total[start : start + _VALUES_PER_BLOCK] for start in starts]
        blocks = list(map(_compress_doubles, blocks)) if merge_on_driver else blocks
        yield pa.record_batch({"start": starts, "values": blocks})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += as_matrix(batch["values"]).sum(axis=0)
        yield pa.record_batch(
            {"start": batch["start"][:1], "values": [_compress_doubles(total)]}
        )

    schema = "start long, values binary"
    if merge_on_driver:
        blocks_df = df.mapInArrow(sum_partition, schema)
    else:
        blocks_df = df.mapInArrow(sum_partition, "start long, values array<double>")
        blocks_df = blocks_df.groupBy("start").applyInArrow(merge_partial_sums, schema)
    total = np.zeros(math.prod(shape))
    for start, compressed in zip(*blocks_df.toArrow().columns, strict=True):
        values = _decompress_doubles(compressed.as_py())
        total[start.as_py() :][: len(values)] += values
    return total.reshape(shape)


def _compress_doubles(values: np.ndarray) -> bytes:
    """Compress losslessly, byte-shuffling to group the zero bytes of counts and quantised sums."""
    return zlib.compress(
        values.astype("<f8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_doubles(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view("<f8")
    )
