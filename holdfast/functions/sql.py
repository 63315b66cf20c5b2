"""Helpers for rendering identifiers and literals as Spark SQL.

Models need one expression per feature. Building them as a single SQL string takes milliseconds,
whereas the `Column` API makes a separate Python-to-JVM call for every operation.
"""

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote a column name, escaping any backticks it contains."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(text: str) -> str:
    """Render a string as a hex-encoded SQL literal, so no characters need escaping."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def string_array_sql(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(text_sql, values))}) AS ARRAY<STRING>)"


def double_sql(value: float) -> str:
    """Render a double as SQL at full precision. Supports infinities."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def double_array_sql(exprs: Iterable[str]) -> str:
    """Render SQL expressions as an array of doubles. The input may be empty."""
    return f"CAST(array({', '.join(exprs)}) AS ARRAY<DOUBLE>)"
