"""Arithmetic helpers that safely handle nulls, NaN, infinities and division by zero."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(*values: ColumnOrName) -> Column:
    """Check that all values are finite. Spark orders NaN above infinity, so one test covers both."""
    return reduce(and_, (F.abs(value) < math.inf for value in values))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), column(value))


def clip(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    value = column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning 0 if the divisor is zero or either operand is null."""
    return or_zero(try_divide(dividend, divisor))


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide non-negative integers using exact integer arithmetic, rounding down."""
    return call_function("div", column(dividend), lit(divisor))


def ceil_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide non-negative integers using exact integer arithmetic, rounding up."""
    return floor_div(column(dividend) + divisor - 1, divisor)
