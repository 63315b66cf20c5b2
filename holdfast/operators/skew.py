"""Salted joins and group aggregates for skewed data, where one key may hold a third of the table.

A window function would shuffle the whole group to one task. Instead, groups are summarised with
map-side partial aggregation. Each summary row is replicated once per salt present in its group,
then joined on key and salt. Small groups need only a copy or two, a hot key is spread over 64
salted keys, and adaptive query execution splits those further if they are still too large.

For joins with a separate lookup table, hot keys are detected by sampling and only those are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from holdfast.functions.numeric import ColumnOrName
from holdfast.operators.reshaping import get_unused_column_name
from holdfast.settings import SEED

# One salt per bit of a 64-bit mask.
_NUM_SALTS = 64
# Sampling fraction for hot key detection, and the minimum sampled rows for a key to count as hot.
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_COUNT = 5
_MAX_HOT_KEYS = 2_000


def salt(*salt_cols: ColumnOrName) -> Column:
    return pmod(xxhash64(*salt_cols), _NUM_SALTS).cast("int")


def salt_bitmask(row_salt: Column) -> Column:
    """Return the aggregate `salts`, a bitmask of the salt values present in the group."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), row_salt)).alias(
        "salts"
    )


def salted_join(
    rows: DataFrame,
    row_salt: Column,
    summary: DataFrame,
    on: Sequence[Column],
    how: str = "inner",
) -> DataFrame:
    """Join on `on` and the salt. `summary` must have `salts` and share no other column with `rows`."""
    salt_col = get_unused_column_name(rows, "salt")
    replicated = (
        summary.withColumn(salt_col, explode(sequence(lit(0), lit(_NUM_SALTS - 1))))
        .where(bit_get("salts", salt_col) == 1)
        .drop("salts")
    )
    return rows.join(
        replicated.hint("merge"), [*on, row_salt == col(salt_col)], how
    ).drop(salt_col)


def with_group_summary(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add named aggregates over each row's group, keeping the groups that satisfy `having`.

    Keys must not be null, and `salt_cols` must vary within a group. `rows` is read twice.
    """
    row_salt = salt(*salt_cols)
    summary = rows.groupBy(*keys).agg(*aggregates, salt_bitmask(row_salt))
    if having is not None:
        summary = summary.where(having)
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    joined = salted_join(
        rows, row_salt, summary.withColumnsRenamed(key_aliases), join_conditions
    )
    return joined.drop(*key_aliases.values())


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys estimated to be at least the size of an average shuffle partition."""
    num_partitions = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_HOT_KEYS
    )
    sample = rows.sample(_SAMPLE_FRACTION, SEED).select(xxhash64(*keys).alias("key"))
    counts = dict(
        sample.rollup("key")
        .count()
        .orderBy(desc("count"), "key")
        .take(num_partitions + 1)
    )
    threshold = max(counts.pop(None, 0) / num_partitions, _MIN_SAMPLE_COUNT)
    return [key for key, count in counts.items() if count >= threshold]


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Inner or left join a lookup table of any size with few rows per key, salting the hot keys.

    Rows with a hot key are salted by partition id, and the matching lookup rows are replicated.
    `hot` affects only load balancing, never the result. If it is omitted, `rows` is read twice.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)
    # Cast keys to the same types, since equal values of different types hash differently.
    cast_keys = [
        col(key).try_cast(rows.schema.toNullable()[key].dataType) for key in keys
    ]
    num_salts = when(xxhash64(*cast_keys).isin(hot), _NUM_SALTS).otherwise(1)
    salt_col = get_unused_column_name(rows, "spread")
    replicated = lookup.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    salted = rows.withColumn(salt_col, spark_partition_id() % num_salts)
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)
