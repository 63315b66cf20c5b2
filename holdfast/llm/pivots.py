"""Fit a pivot-permutation index on a bounded sample of the vectors.

Embeddings often share a dominant direction that would make all pivots similar, so vectors are
centred on the sample mean. The number of posting lists needed per vector depends on the data. Each
candidate configuration is evaluated on synthetic neighbours at the similarity threshold, and the
cheapest one that meets the recall target is selected. For large tables, lists are keyed by two or
three pivots, which partitions them more finely.
"""

import math
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np

from holdfast.settings import SEED

# Maximum vector-pivot similarities held at once, small enough to fit in the CPU cache.
CELLS_PER_BATCH = 1 << 18
# Number of sampled vectors used to evaluate candidate configurations.
PROBES = 1_000

# Adding a vector to a posting list costs about as much as this many pairwise comparisons.
_PAIRS_PER_ENTRY = 300
_MAX_ENTRIES = 1_000
_WIDENINGS = (1, 1.5, 2, 3, 4, 6, 8)
_MAX_KEY_SIZE = 3


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for building the pivot index.

    Pivots are sampled from the distinct vectors. Their number balances the cost of computing
    signatures against the cost of searching posting lists, up to `max_pivots`. Every vector is
    indexed: its signature is its `described` nearest pivots, and its index keys are all `key_size`
    combinations of its `entered` nearest. These three settings are minimums. Calibration raises
    them, and lowers `min_shared`, to reach the target `recall` on worst-case pairs or to reduce the
    cost of long lists. Each processing wave holds the total byte size of the vectors or
    `wave_bytes`, whichever is larger.
    """

    max_pivots: int = 16_384
    described: int = 24
    entered: int = 8
    key_size: int = 1
    min_shared: int = 4
    recall: float = 0.95
    block_rows: int = 1_024
    wave_bytes: int = 256 << 20
    seed: int = SEED

    def __post_init__(self):
        if not 1 <= self.key_size <= self.entered <= self.described:
            raise ValueError("the index needs 1 <= key_size <= entered <= described")

    @property
    def pivot_type(self) -> np.dtype:
        """The smallest signed dtype for pivot ids, since every posting list entry carries them."""
        return np.min_scalar_type(-self.max_pivots)

    def pivots_for(self, num_vectors: int) -> int:
        return min(
            math.ceil(self.entered * math.sqrt(num_vectors / 2)), self.max_pivots
        )


class Pivots(NamedTuple):
    """Unit-length pivot `directions`, relative to the mean (`centre`) of the unit vectors."""

    centre: np.ndarray
    directions: np.ndarray

    @classmethod
    def among(cls, sample: np.ndarray, max_pivots: int, threshold: float) -> "Pivots":
        """Select up to `max_pivots` unit vectors, preferring those far from all earlier ones.

        Many pivots in a tight cluster would scatter its members randomly across posting lists, so
        a vector whose similarity to an earlier one reaches `threshold` is never selected.
        """
        centre = sample.mean(axis=0)
        directions = l2_normalize(sample - centre)
        max_cosines = _max_preceding_cosine(directions).clip(2 * threshold - 1)
        order = max_cosines.argsort(kind="stable")
        order = order[_max_preceding_cosine(sample)[order] < threshold]
        return cls(centre, directions[order[:max_pivots]])

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of up to `k` nearest pivots for each unit vector, nearest first."""
        k, results = min(k, len(self.directions)), []
        batch_size = max(CELLS_PER_BATCH // len(self.directions), 1)
        for start in range(0, len(vectors), batch_size):
            distances = (
                self.centre - vectors[start : start + batch_size]
            ) @ self.directions.T
            nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
            order = np.take_along_axis(distances, nearest, 1).argsort(
                axis=1, kind="stable"
            )
            results.append(np.take_along_axis(nearest, order, 1))
        return np.concatenate(results)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-30)


def calibrate_index(
    index: PivotIndex,
    pivots: Pivots,
    probes: np.ndarray,
    num_vectors: int,
    threshold: float,
) -> PivotIndex:
    """Return the cheapest configuration meeting the recall target, or else the highest-recall one.

    Cost is estimated for `num_vectors` vectors distributed like `probes`.
    """
    max_depth = round(index.described * max(_WIDENINGS))
    probe_pivots = pivots.nearest(probes, max_depth)
    neighbour_pivots = pivots.nearest(
        _worst_case_neighbours(probes, pivots.centre, threshold), max_depth
    )

    def count_shared_pivots(k: int) -> np.ndarray:
        combined = np.sort(np.hstack([probe_pivots[:, :k], neighbour_pivots[:, :k]]))
        return (np.diff(combined) == 0).sum(axis=1)

    config_scores = {}
    for scale, key_size in product(_WIDENINGS, range(_MAX_KEY_SIZE)):
        index_depth, signature_size = (
            round(scale * n) for n in (index.entered, index.described)
        )
        key_size = min(index.key_size + key_size, index_depth)
        num_entries = math.comb(min(index_depth, probe_pivots.shape[1]), key_size)
        if config_scores and not 0 < num_entries <= _MAX_ENTRIES:
            continue
        overlaps = count_shared_pivots(signature_size)
        min_shared = min(
            index.min_shared, int(np.quantile(overlaps, (1 - index.recall) / 5))
        )
        recall = np.mean(
            (count_shared_pivots(index_depth) >= key_size) & (overlaps >= min_shared)
        )
        cost = num_entries * _PAIRS_PER_ENTRY + num_vectors / 2 * _mean_collisions(
            probe_pivots[:, :index_depth], key_size
        )
        overrides = {
            "entered": index_depth,
            "described": signature_size,
            "min_shared": min_shared,
        }
        config_scores[replace(index, key_size=key_size, **overrides)] = (
            -min(recall, index.recall),
            cost,
        )
    return min(config_scores, key=config_scores.get)


def _max_preceding_cosine(vectors: np.ndarray) -> np.ndarray:
    """Return each unit vector's maximum cosine similarity to any earlier one, floored at 0."""
    max_cosines = []
    batch_size = max(CELLS_PER_BATCH // len(vectors), 1)
    for start in range(0, len(vectors), batch_size):
        cosines = vectors[start : start + batch_size] @ vectors[: start + batch_size].T
        max_cosines.append(np.tril(cosines, start - 1).max(axis=1))
    return np.concatenate(max_cosines)


def _worst_case_neighbours(
    probes: np.ndarray, centre: np.ndarray, threshold: float
) -> np.ndarray:
    """Generate a worst-case neighbour at the similarity threshold for each probe.

    Each probe is rotated about the centre's axis towards another probe, so that as much of the
    similarity as possible comes from the component along that axis.
    """
    axial = np.outer(probes @ l2_normalize(centre), l2_normalize(centre))
    radius = np.linalg.norm(probes - axial, axis=1, keepdims=True)
    radial = l2_normalize(probes - axial)
    other_radial = np.roll(radial, 1, axis=0)
    tangent = l2_normalize(
        other_radial - radial * (radial * other_radial).sum(axis=1, keepdims=True)
    )
    cosine = np.maximum(1 - (1 - threshold) / np.maximum(radius**2, 1e-30), 0)
    return axial + radius * (cosine * radial + np.sqrt(1 - cosine**2) * tangent)


def _mean_collisions(pivot_ids: np.ndarray, key_size: int) -> float:
    """Return the mean number of posting lists shared by a pair of vectors."""
    unique_ids, codes = np.unique(pivot_ids, return_inverse=True)
    membership = np.zeros((len(unique_ids), len(pivot_ids)), np.uint8)
    membership[codes, np.arange(len(pivot_ids))[:, None]] = 1
    overlaps = sum(membership[column] for column in codes.T)[
        np.triu_indices(len(pivot_ids), 1)
    ]
    collisions = [
        math.comb(overlap, key_size) for overlap in range(pivot_ids.shape[1] + 1)
    ]
    return (
        np.bincount(overlaps, minlength=len(collisions))
        @ collisions
        / max(len(overlaps), 1)
    )
