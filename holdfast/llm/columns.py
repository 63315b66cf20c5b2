"""Helpers for reading input columns and adding result columns to DataFrames of any schema.

All operators follow the same rules. Input columns are preserved unless a result column of the same
name overwrites them. Null text is treated as empty. Rows with a null id are keyed by their text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from holdfast.operators.reshaping import get_unused_column_name

_SURROGATE_ID_BASE = 1 << 62


def sanitize_text(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Return the integer id, falling back to a surrogate key (>= 2**62) hashed from the text."""
    surrogate_key = (
        shiftrightunsigned(xxhash64(sanitize_text(text_column)), 2) + _SURROGATE_ID_BASE
    )
    return coalesce(col(id_column).cast("long"), surrogate_key)


def isolate_columns(
    df: DataFrame, *required: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Temporarily rename all but the required columns to avoid collisions with result columns.

    Also returns a function that restores a derived DataFrame to the original columns of `df`.
    """
    aliases = [
        name if name in required else f"_other_{i}" for i, name in enumerate(df.columns)
    ]
    return df.toDF(*aliases), lambda result_df: result_df.select(aliases).toDF(
        *df.columns
    )


def flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    """Replace the struct column `struct_name` with its fields."""
    fields = df.schema[struct_name].dataType.names
    return df.withColumns({name: col(struct_name)[name] for name in fields}).drop(
        struct_name
    )


def with_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct expression as columns, evaluating it only once."""
    temp_column = get_unused_column_name(df, "record")
    return flatten_struct(df.withColumn(temp_column, struct_expr), temp_column)
