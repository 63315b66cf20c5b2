"""Stream deduplication that processes each row once, however often or late it is redelivered.

Streaming `dropDuplicates` keeps one state row per id and shuffles every copy of a retried row to
one task. Here duplicates are reduced before the shuffle, and seen ids are stored in a table with
one bitmap per block of 64 consecutive ids. It is committed atomically with the batch's output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, col, lit, pmod, shiftright

from holdfast.sources.folders import Folder
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.versions import VersionStore
from holdfast.streaming.runner import StreamOptions, publish_batches

_BLOCK_BITS = 6


def publish_deduplicated_batches(
    stream: DataFrame,
    key: str,
    versions: VersionStore,
    write_batch: Callable[[Folder, DataFrame], object],
    options: StreamOptions,
) -> None:
    """Like `publish_batches`, but deduplicate across batches on `key`, a non-null integer column."""
    seen_keys = KeyedTable(versions, merged_bitmaps)

    def write_new_rows(staging_dir: Folder, batch: DataFrame) -> None:
        new_rows = deduplicate_batch(batch, key, seen_keys.stored_rows()).persist()
        try:
            write_batch(staging_dir, new_rows)
            seen_keys.upsert(staging_dir, build_key_bitmaps(new_rows, key))
        finally:
            new_rows.unpersist()

    publish_batches(stream, versions, write_new_rows, options)


def deduplicate_batch(
    batch: DataFrame, key: str, seen_bitmaps: DataFrame | None
) -> DataFrame:
    """Return one row per key, excluding keys already recorded in `seen_bitmaps`."""
    deduplicated = batch.dropDuplicates([key])
    if seen_bitmaps is None:
        return deduplicated
    # Ids are assigned in arrival order, so filtering on the batch's range skips most stored data.
    min_block, max_block = batch.agg(
        F.min(_block_index(key)), F.max(_block_index(key))
    ).first()
    bitmaps = seen_bitmaps.where(col("block").between(min_block, max_block))
    is_seen = (_block_index(key) == bitmaps["block"]) & (
        bitmaps["bits"].bitwiseAND(_bit_mask(key)) != 0
    )
    return deduplicated.join(bitmaps, is_seen, "left_anti")


def build_key_bitmaps(df: DataFrame, key: str) -> DataFrame:
    """Map each row to its key's `block` index and a `bits` mask with only that key's bit set."""
    return df.select(_block_index(key).alias("block"), _bit_mask(key).alias("bits"))


def merged_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge bitmaps into one per block, sorted by block within each partition."""
    merged = bitmaps.groupBy("block").agg(bit_or("bits").alias("bits"))
    return merged.sortWithinPartitions("block")


def _block_index(key: str) -> Column:
    return shiftright(col(key).cast("long"), _BLOCK_BITS)


def _bit_mask(key: str) -> Column:
    bit_index = pmod(key, 1 << _BLOCK_BITS).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
