"""Deterministic random values derived from a seed, a namespace and the row's key columns.

Unlike `rand`, results are stable across repartitioning and task retries.
Values from different namespaces are independent.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import cos, get, lit, log, shiftrightunsigned, sqrt, xxhash64

from holdfast.functions.numeric import ColumnOrName, flag
from holdfast.settings import SEED


def seeded_hash(namespace: str, *keys: ColumnOrName, seed: int = SEED) -> Column:
    """Return a seeded 64-bit hash of the keys. Sorting by it gives a pseudorandom row order."""
    return xxhash64(lit(f"{seed}:{namespace}"), *keys)


def uniform(namespace: str, *keys: ColumnOrName, seed: int = SEED) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (
        shiftrightunsigned(seeded_hash(namespace, *keys, seed=seed), 12) + 0.5
    ) / 2.0**52


def normal(namespace: str, *keys: ColumnOrName, seed: int = SEED) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(f"{namespace}:radius", *keys, seed=seed)))
    return radius * cos(math.tau * uniform(f"{namespace}:angle", *keys, seed=seed))


def choice(
    namespace: str,
    *keys: ColumnOrName,
    chances: Mapping[float, float],
    seed: int = SEED,
) -> Column:
    """Sample from a discrete distribution, where `chances` maps each value to its probability."""
    sample = uniform(namespace, *keys, seed=seed)
    thresholds = list(accumulate(chances.values()))[:-1]
    return get(
        lit(list(chances)), sum(flag(sample >= threshold) for threshold in thresholds)
    )
