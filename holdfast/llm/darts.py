"""Executor-side weighted word shingling and DartMinHash signatures (Christiani 2020).

Each element's hash seeds a Poisson process of points ("darts") on a plane with a weight axis and a
rank axis. A dart hits a set if it lies below the set's weight for that element. Each dart maps to
one signature coordinate, which keeps its lowest-ranked hit. The probability that two sets agree in
a coordinate then equals their weighted Jaccard similarity.

Only low-rank darts are generated, so a signature of k coordinates costs about
`total weight + k log k` hashes, compared with `elements * k` for classic MinHash.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.errors import validate_choices
from holdfast.llm.arrays import combine, expand_counts, mix64, counts_to_offsets
from holdfast.llm.words import Words, window_hashes
from holdfast.settings import SEED

# Functions that map a shingle's frequency within a text to its weight.
WEIGHTINGS = {
    "count": lambda counts: counts.astype(float),
    "log": lambda counts: 1 + np.log(counts),
    "binary": lambda counts: np.ones(len(counts)),
}

# CDF of the Poisson distribution with mean 1, scaled to the 64-bit hash range.
_POISSON = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(16)]) * 2.0**64
).astype("u8")
# A dart's rank (arrival time) is its layer index followed by this many fractional bits.
_TIME_BITS = 44
_NO_DART = np.iinfo(np.uint64).max
_STEPS_PER_BATCH = 1_024


class WeightedSets(NamedTuple):
    """Weighted sets as ragged arrays. Elements are sorted within each set, and weights are >= 1."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.offsets[:-1])


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Texts match if the weighted Jaccard similarity of their shingles is at least `threshold`. A pair
    with similarity s shares no bucket with probability (1 - s**band_width)**bands. By default that
    is 5 in 100,000 at 0.8, and 2 in 10 billion at 0.9. A task compares about two blocks at most.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighting: str = "log"
    ignore_case: bool = True
    bands: int = 25
    band_width: int = 5
    block_bytes: int = 1 << 20
    seed: int = SEED

    def __post_init__(self):
        validate_choices("weighting", [self.weighting], WEIGHTINGS)
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def words(self, texts: pa.Array) -> Words:
        return Words.of(pc.utf8_lower(texts) if self.ignore_case else texts)

    def shingles(self, texts: pa.ChunkedArray) -> WeightedSets:
        return shingles(
            self.words(texts.combine_chunks()), self.shingle_words, self.weighting
        )


def shingles(words: Words, width: int, weighting: str) -> WeightedSets:
    """Return the weighted set of `width`-word shingles for each text.

    Shorter texts, including empty ones, are padded to a single shingle.
    """
    padded_counts = np.maximum(words.counts, width)
    padded_offsets = counts_to_offsets(padded_counts)
    text_idx, positions = expand_counts(words.counts)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[padded_offsets[text_idx] + positions] = words.hashes()

    text_idx, positions = expand_counts(padded_counts - width + 1)
    elements = window_hashes(padded, width)[padded_offsets[text_idx] + positions]
    shingle_offsets = counts_to_offsets(padded_counts - width + 1)
    for text_shingles in np.split(elements, shingle_offsets[1:-1]):
        text_shingles.sort()
    unique_idx = np.flatnonzero((positions == 0) | (elements != np.roll(elements, 1)))
    weights = WEIGHTINGS[weighting](np.diff(unique_idx, append=len(elements)))
    return WeightedSets(
        elements[unique_idx], weights, np.searchsorted(unique_idx, shingle_offsets)
    )


def minhash_signatures(sets: WeightedSets, size: int, seed: int) -> np.ndarray:
    """Return one signature per set, with the minimum dart rank in each of `size` coordinates.

    Each plane is divided into unit cells: strips on the weight axis and layers on the rank axis.
    Sets with an empty coordinate continue to higher layers, which cannot change filled coordinates.
    """
    set_idx = expand_counts(np.diff(sets.offsets))[0]
    element_idx, weight_level = expand_counts(np.ceil(sets.weights).astype(np.int64))
    strips = combine(sets.elements[element_idx] + np.uint64(seed), weight_level)
    set_idx = set_idx[element_idx]
    residuals = sets.weights[element_idx] - weight_level

    layer_counts = np.ceil(size * (math.log(size) + 1) / sets.totals()).astype(np.int64)
    signatures = np.full((len(layer_counts), size), _NO_DART, np.uint64)
    iteration = 0
    while len(strips):
        strip_idx, layer = expand_counts(layer_counts[set_idx])
        layer += iteration * layer_counts[set_idx[strip_idx]]
        cells = combine(strips[strip_idx], layer)
        cell_idx, dart_idx = expand_counts(np.searchsorted(_POISSON, cells))
        darts = combine(cells[cell_idx], dart_idx)
        if residuals.min() < 1:
            is_hit = mix64(darts) < residuals[strip_idx[cell_idx]] * 2.0**64
            darts, cell_idx = darts[is_hit], cell_idx[is_hit]
        ranks = (layer[cell_idx].astype(np.uint64) << _TIME_BITS) | (
            darts >> (64 - _TIME_BITS)
        )
        coordinate = (darts % size).astype(np.int64)
        np.minimum.at(
            signatures.ravel(), set_idx[strip_idx[cell_idx]] * size + coordinate, ranks
        )

        unfinished = (signatures == _NO_DART).any(axis=1)[set_idx]
        strips = strips[unfinished]
        set_idx = set_idx[unfinished]
        residuals = residuals[unfinished]
        iteration += 1
    return signatures


def pairwise_jaccard(sets: WeightedSets) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity matrix for a bounded number of sets.

    Each element's weights across all sets are sorted and split into incremental steps. The minimum
    of two weights is the sum of the steps they share, so intersections can be computed as a product
    of indicator matrices.
    """
    totals = sets.totals()
    order = np.lexsort((sets.weights, sets.elements))
    elements = sets.elements[order]
    weights = sets.weights[order]
    set_idx = expand_counts(np.diff(sets.offsets))[0][order]
    positions = np.arange(len(order))
    is_first = positions == np.searchsorted(elements, elements)
    increments = weights - np.where(is_first, 0, np.roll(weights, 1))
    set_counts = np.searchsorted(elements, elements, "right") - positions
    shared_steps = np.flatnonzero((increments > 0) & (set_counts > 1))

    intersections = np.zeros((len(totals), len(totals)))
    for start in range(0, len(shared_steps), _STEPS_PER_BATCH):
        steps = shared_steps[start : start + _STEPS_PER_BATCH]
        step_idx, member_idx = expand_counts(set_counts[steps])
        indicators = np.zeros((len(totals), len(steps)))
        indicators[set_idx[steps[step_idx] + member_idx], step_idx] = 1
        intersections += (indicators * increments[steps]) @ indicators.T
    np.fill_diagonal(intersections, totals)
    return intersections / (totals[:, None] + totals - intersections)
