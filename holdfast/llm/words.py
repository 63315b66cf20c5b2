"""Word splitting on ASCII whitespace, and hashing of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from holdfast.functions.numeric import ColumnOrName
from holdfast.llm.arrays import (
    GOLDEN_GAMMA,
    combine,
    expand_counts,
    from_binary,
    mix64,
    counts_to_offsets,
)

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
# Word separator bytes for punctuation-insensitive matching. Assumes UTF-8 with A-Z lowercased.
PUNCTUATION = rb"\x00-\x2F\x3A-\x60\x7B-\x7F"


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    return coalesce(trim(regexp_replace(text, SPACES, " ")), lit(""))


def to_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the newline-terminated texts as bytes, with offsets. Null is treated as empty."""
    texts = texts.cast(pa.string()).fill_null("")
    return from_binary(pc.binary_join_element_wise(texts, "", "\n"), np.uint8)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """Executor-side view of the words in a batch of texts, indexed across the whole batch."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words, treating null as empty. Each text in `data` ends in a newline."""
        data, bounds = to_terminated_bytes(texts)
        transitions = np.flatnonzero(np.diff(is_space(data), prepend=True))
        starts, ends = transitions[::2], transitions[1::2]
        return cls(data, starts, ends - starts, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return range_hashes(self.data, self.starts, self.lengths)

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and the word offsets."""
        keep_mask = ~is_space(self.data)
        keep_mask[self.starts + self.lengths] = True
        data = self.data[keep_mask]
        bounds = counts_to_offsets(self.lengths + 1)
        data[bounds[1:] - 1] = 0x20
        return data, bounds


def range_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range, read in 8-byte blocks. Ranges must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    block_counts = (lengths + 7) >> 3
    range_idx, block_idx = expand_counts(block_counts)
    remaining = lengths[range_idx] - 8 * block_idx
    excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
    hashes = combine(
        mix64(
            (uint64_view[starts[range_idx] + 8 * block_idx] << excess_bits)
            + GOLDEN_GAMMA
        ),
        remaining,
    )
    return np.add.reduceat(hashes, counts_to_offsets(block_counts)[:-1])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, ignoring text boundaries."""
    return reduce_windows(combine, hashes, width)


def reduce_windows(merge, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of `width` values by merging overlapping half-width windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width += step
    return values
