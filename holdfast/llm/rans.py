"""Static interleaved range asymmetric numeral system (rANS) codec (Duda 2013, Giesen 2014).

Runs on executors. A block's tokens are interleaved in rows across 32 lanes. Each lane has a 64-bit
state, and all lanes write to one stream of 32-bit words. Every 512 rows, a checkpoint records the
states and the stream offset, so the spans between checkpoints decode independently. Encoding is
vectorized across blocks, and decoding across spans.
"""

import zlib
from typing import NamedTuple

import numpy as np

from holdfast.errors import InvalidDataError
from holdfast.llm.arrays import expand_counts, counts_to_offsets

LANES = 32
CHECKPOINT_ROWS = 512
# Frequencies sum to 2**PRECISION, which is also the exclusive upper bound on token ids.
PRECISION = 20

WORD = np.dtype("<u4")
CHECKPOINT = np.dtype([("word", "<i8"), ("states", "<i8", LANES)])

_WORD_BITS = 32
_MIN_STATE = 1 << 31


class Blocks(NamedTuple):
    """The concatenated streams and checkpoints of encoded blocks, with per-block offsets."""

    words: np.ndarray
    word_offsets: np.ndarray
    checkpoints: np.ndarray
    checkpoint_offsets: np.ndarray


def frequency_table(tokens: np.ndarray) -> bytes:
    """Build a compressed frequency table by scaling exact counts; observed ids get at least 1."""
    if tokens.max() >> PRECISION:
        raise InvalidDataError(f"token ids must be below {1 << PRECISION:,}")
    counts = np.bincount(tokens)
    free_slots = (1 << PRECISION) - np.count_nonzero(counts)
    frequencies = (counts > 0) + np.diff(
        counts_to_offsets(counts) * free_slots // len(tokens)
    )
    return zlib.compress(frequencies.astype(WORD))


def encode(table: bytes, tokens: np.ndarray, sizes: np.ndarray) -> Blocks:
    """Encode `tokens` as consecutive blocks of the given sizes. Blocks must be non-empty."""
    frequencies, cdf = _frequency_ranges(table)
    row_counts = -(-sizes // LANES)
    row_offsets = counts_to_offsets(row_counts)
    interleaved = np.full((row_offsets[-1], LANES), frequencies.argmax(), np.int32)
    interleaved[_token_mask(sizes, row_offsets)] = tokens

    span_counts = -(-row_counts // CHECKPOINT_ROWS)
    span_offsets = counts_to_offsets(span_counts)
    checkpoints = np.zeros(span_offsets[-1], CHECKPOINT)
    words = np.zeros(interleaved.shape, WORD)
    emitted = np.zeros(interleaved.shape, bool)

    # Rows are encoded in reverse. Sort by descending row count so the active blocks form a prefix.
    order = np.argsort(-row_counts, kind="stable")
    all_states = np.full((len(sizes), LANES), _MIN_STATE, np.int64)
    active_counts = np.searchsorted(-row_counts[order], -np.arange(row_counts.max()))
    for step in reversed(range(len(active_counts))):
        blocks = order[: active_counts[step]]
        states = all_states[: active_counts[step]]
        rows = row_offsets[blocks] + step
        token = interleaved[rows]
        frequency = frequencies.take(token)
        renorm = states >> (63 - PRECISION) >= frequency
        words[rows], emitted[rows] = states, renorm
        quotient, remainder = np.divmod(states >> (renorm * _WORD_BITS), frequency)
        states[:] = (quotient << PRECISION) + remainder + cdf.take(token)
        if step % CHECKPOINT_ROWS == 0:
            checkpoints["states"][
                span_offsets[blocks] + step // CHECKPOINT_ROWS
            ] = states

    word_offsets = counts_to_offsets(emitted.sum(axis=1))
    block, span = expand_counts(span_counts)
    starts = row_offsets[block]
    checkpoints["word"] = (
        word_offsets[starts + span * CHECKPOINT_ROWS] - word_offsets[starts]
    )
    return Blocks(words[emitted], word_offsets[row_offsets], checkpoints, span_offsets)


def decode(table: bytes, blocks: Blocks, sizes: np.ndarray) -> np.ndarray:
    """Decode blocks of the given sizes and return their concatenated tokens."""
    frequencies, cdf = _frequency_ranges(table)
    slot_to_token = np.repeat(np.arange(len(frequencies), dtype=np.int32), frequencies)
    row_counts = -(-sizes // LANES)
    row_offsets = counts_to_offsets(row_counts)

    block, span = expand_counts(np.diff(blocks.checkpoint_offsets))
    span_row_counts = np.minimum(
        row_counts[block] - span * CHECKPOINT_ROWS, CHECKPOINT_ROWS
    )
    order = np.argsort(-span_row_counts, kind="stable")
    starts = (row_offsets[block] + span * CHECKPOINT_ROWS)[order]
    cursors = (blocks.word_offsets[block] + blocks.checkpoints["word"])[order]
    states = blocks.checkpoints["states"][order]

    interleaved = np.zeros((row_offsets[-1], LANES), WORD)
    active_counts = np.searchsorted(
        -span_row_counts[order], -np.arange(span_row_counts.max())
    )
    for step, count in enumerate(active_counts):
        slot = states[:count] & ((1 << PRECISION) - 1)
        interleaved[starts[:count] + step] = token = slot_to_token.take(slot)
        states = (
            frequencies.take(token) * (states[:count] >> PRECISION)
            + slot
            - cdf.take(token)
        )
        renorm = states < _MIN_STATE
        read_offsets = cursors[:count, None] + renorm.cumsum(axis=1)
        states[renorm] = (
            states[renorm] << _WORD_BITS | blocks.words[read_offsets[renorm] - 1]
        )
        cursors = read_offsets[:, -1]
    return interleaved[_token_mask(sizes, row_offsets)]


def _frequency_ranges(table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each token id's frequency and the cumulative frequency of all smaller ids."""
    frequencies = np.frombuffer(zlib.decompress(table), WORD).astype(np.int64)
    return frequencies, counts_to_offsets(frequencies)


def _token_mask(sizes: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of non-padding positions; a block's last row may be partially filled."""
    mask = np.ones((row_offsets[-1], LANES), bool)
    mask[row_offsets[1:] - 1] = np.arange(LANES) <= (sizes[:, None] - 1) % LANES
    return mask
