"""Sequence packing by power-of-two decomposition (Pouransari et al. 2024).

Each document is split into maximum-length sequences, plus one sequence per set bit of the remaining
length. Sequences of equal length form a bucket from which batches are sampled. This needs no
padding or truncation, and no sequence spans two documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, broadcast, col, desc, expr

from holdfast.llm.arrays import expand_counts, counts_to_offsets, to_binary
from holdfast.llm.columns import sanitize_text
from holdfast.llm.tokens import Encoder
from holdfast.operators.ordering import with_running_totals
from holdfast.sources.scratch import materialise, materialise_with_count

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, task long, place long"
# With a single dense integer join key, this many counts take 100 MB, enough for 250,000 tasks.
_BROADCAST_SHARES = 2_750_000


def pack_sequences(
    docs: DataFrame,
    encoder: Encoder,
    max_length: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise and split the documents, returning one row per sequence.

    The output columns are `sequence_id`, `length`, `ids`, `doc_id`, `start` and `doc_tokens`. `ids`
    holds little-endian unsigned 32-bit integers, and `start` is the token offset in the document.
    Sequence ids are consecutive from 0, ordered by descending length and then by input order. Write
    the result with `partitionBy("length")`.

    Every row is packed in full, including duplicates and rows with a null id. A null or empty text
    produces only the end token. Empty input returns no rows, and other input columns are dropped.
    A long text needs about 20 times its size in memory.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("the longest sequence must be a power of two")
    encode = encoder.for_tasks(docs.sparkSession)
    lengths = max_length >> np.arange(max_length.bit_length())

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_totals = np.zeros(len(lengths), np.int64)
        for doc_ids, tokens, offsets in encode(batches):
            doc_lengths = np.diff(offsets)
            counts = doc_lengths[:, None] // lengths
            counts[:, 1:] &= 1
            flat_idx, repeat_idx = expand_counts(counts.ravel())
            doc_idx, bucket_idx = np.divmod(flat_idx, len(lengths))
            bounds = counts_to_offsets(lengths[bucket_idx])
            preceding_counts = bucket_totals + counts.cumsum(axis=0) - counts
            bucket_totals += counts.sum(axis=0)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "start": bounds[:-1] - offsets[doc_idx],
                    "length": lengths[bucket_idx],
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": to_binary(tokens, bounds),
                    "task": np.full(len(flat_idx), TaskContext.get().partitionId()),
                    "place": preceding_counts.ravel()[flat_idx] + repeat_idx,
                }
            )

    doc_id = col(id_column).cast("long").alias("doc_id")
    texts = docs.select(doc_id, sanitize_text(text_column).alias("text"))
    sequences = materialise(texts.mapInArrow(decompose, _PIECES_SCHEMA))

    # Sort only the counts per bucket and task, to avoid sorting the token data.
    join_key = col("task") * len(lengths) + bit_count(col("length") - 1)
    group_counts, num_groups = materialise_with_count(
        sequences.groupBy("length", "task").count()
    )
    group_counts = with_running_totals(
        group_counts, [desc("length"), "task"], sums=["count"], largest_group=num_groups
    )
    id_offsets = group_counts.select(
        join_key.alias("share"), expr("running_count - count AS first")
    )
    id_offsets = (
        broadcast(id_offsets) if num_groups <= _BROADCAST_SHARES else id_offsets
    )
    return sequences.join(id_offsets, join_key == col("share")).selectExpr(
        "first + place AS sequence_id", "length", "ids", "doc_id", "start", "doc_tokens"
    )
