"""Helpers to explode, unpivot and deduplicate DataFrames."""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit, struct

from holdfast.functions.numeric import ColumnOrName, column


def get_unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a name that does not collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def explode_over_values(df: DataFrame, col_name: str, values: Sequence) -> DataFrame:
    """Replicate each row once per parameter value, so that a single job covers all values."""
    return df.withColumn(col_name, explode(lit(list(values))))


def stack_variants(
    label_col: str, value_col: str, variants: Mapping[str, ColumnOrName]
) -> Column:
    """Return a generator column that unpivots `variants` into (`label_col`, `value_col`) rows."""
    structs = [
        struct(lit(k).alias(label_col), column(v).alias(value_col))
        for k, v in variants.items()
    ]
    return inline(array(*structs))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by the `order_by` columns.

    Partial aggregation means each task shuffles only one row per key, even for hot keys.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order_by, *value_cols)).alias("last"))
    return latest.select(*keys, "last.*").select(df.columns)
