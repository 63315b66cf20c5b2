"""Executor-side helpers for size-bounded batching and ragged array indexing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays built from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs element-wise. The values in `first` must already be hashes."""
    return mix64(first * GOLDEN_GAMMA + second.astype(np.uint64, copy=False))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def coverage_mask(
    starts: np.ndarray, lengths: np.ndarray | int, size: int
) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by at least one range."""
    start_counts = np.bincount(starts, minlength=size + 1)
    end_counts = np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices that exceed `limit` by at most their last item."""
    starts = np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def text_slices(
    texts: pa.Array, limit: int = CHUNK_BYTES, per_row: int = 1
) -> list[slice]:
    """Return row slices of about `limit` bytes, adding `per_row` bytes of overhead to each row."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + per_row, limit
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES, per_row: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their `text` column."""
    for batch in batches:
        for rows in text_slices(batch["text"], limit, per_row):
            yield batch[rows]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each range of `values` as binary, which Spark transfers faster than numeric arrays."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a string or binary column into a flat array of values and its row offsets."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
        : len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def rows_from_binary(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    return from_binary(column, dtype)[0].reshape(len(column), -1)
