"""Aggregates and distributions that Spark lacks or leaves undefined on constant input."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    avg,
    cos,
    covar_pop,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zip_with,
)

from holdfast.functions.numeric import ColumnOrName, clip, column

# P-values below this threshold are reported as 0.
NEGLIGIBLE_P = 1e-12


def has_variation(value: ColumnOrName) -> Column:
    """Check whether a group's values differ. Avoids variance, which rounding can make nonzero."""
    return F.min(value) < F.max(value)


def stable_mean(value: ColumnOrName) -> Column:
    """Compute a group's mean, with no rounding error when all values are equal."""
    return when(has_variation(value), avg(value)).otherwise(F.min(value))


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute a group's Pearson correlation, or null if either column is constant."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_variation(x) & has_variation(y), clip(F.round(correlation, 14), -1.0, 1.0)
    )


def correlation_p_value(correlation: ColumnOrName, row_count: ColumnOrName) -> Column:
    """Return the two-sided t-test p-value of a correlation, or null for fewer than three rows.

    With sin(theta) = |r|, the p-value is the integral of cos^(n-3) over [theta, pi/2] divided by
    its integral over [0, pi/2]. The integrand becomes negligible within 10/sqrt(n), so
    Gauss-Legendre quadrature over an interval of that width is accurate for any n.
    """
    nodes, weights = np.polynomial.legendre.leggauss(32)
    nodes, weights = lit((nodes + 1) / 2), lit(weights)
    power = column(row_count) - 3

    def integrate_tail(start: Column) -> Column:
        width = least(math.pi / 2 - start, 10 / sqrt(power + 1))
        terms = zip_with(
            nodes, weights, lambda x, w: w * F.pow(cos(start + width * x), power)
        )
        return width * aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    p_value = integrate_tail(asin(F.abs(correlation))) / integrate_tail(lit(0.0))
    return when(power >= 0, when(p_value < NEGLIGIBLE_P, 0.0).otherwise(p_value))
