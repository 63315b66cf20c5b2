"""Ranks and running totals over groups of any size.

A window sends a whole group to one task. To avoid that skew, rows are sorted into range partitions
("slices"), and each slice is offset by the totals of the preceding ones. The work stays distributed
even when one group holds most of the table or one value dominates a group.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    rank,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from holdfast.functions.numeric import ColumnOrName, ceil_div, or_zero
from holdfast.operators.reshaping import stack_variants
from holdfast.operators.summaries import join_summary, join_summary_with_max_size
from holdfast.sources.scratch import materialise

# Use a plain window when groups are guaranteed to have at most this many rows.
WINDOW_ROWS = 100_000
# A value is a hot key if its row count exceeds both WINDOW_ROWS and this fraction of its group.
_HOT_KEY_FRACTION = 1e-4
_BUCKETS_PER_DOUBLING = 64


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add `place` (1-based), `group_size`, and `running_<c>` and `total_<c>` for each of `sums`.

    `order_by` must leave no ties within a group, and the summed columns must not contain nulls.
    `largest_group` is a guaranteed upper bound on the rows per group, if known.
    """
    if fits_single_task(largest_group):
        return with_window_running_totals(df, order_by, by, sums)

    # Partition and row IDs are non-deterministic, so materialise them to keep them stable.
    group_key = struct(*by) if by else lit(0)
    position_cols = {
        "_slice": struct(
            group_key.alias("group"), spark_partition_id().alias("number")
        ),
        "_row": monotonically_increasing_id(),
    }
    sorted_df = materialise(df.orderBy(*by, *order_by).withColumns(position_cols))

    slice_totals = sorted_df.groupBy("_slice").agg(
        F.min("_row").alias("_first"),
        count("*").alias("_rows"),
        *(F.sum(name).alias(name) for name in sums),
    )
    group_window = Window.partitionBy("_slice.group").orderBy("_slice.number")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = slice_totals.select(
        "_slice",
        (or_zero(F.sum("_rows").over(preceding_window)) - col("_first") + 1).alias(
            "place"
        ),
        F.sum("_rows").over(full_window).alias("group_size"),
        *(
            or_zero(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in sums
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in sums),
    )

    joined_df = join_summary(sorted_df, offsets, ["_slice"]).withColumn(
        "_task", col("_slice.number")
    )
    if sums:
        # Hash partitioning would send several slices to one task and leave other tasks idle.
        joined_df = joined_df.repartitionById(
            max(sorted_df.rdd.getNumPartitions(), 2), "_task"
        )
    slice_window = Window.partitionBy("_task", *by).orderBy("_row")
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    local_cols = {"place": col("_row")} | {
        f"running_{c}": F.sum(c).over(running_window) for c in sums
    }
    global_cols = {name: col(name) + value for name, value in local_cols.items()}
    return joined_df.withColumns(global_cols).drop("_task", *position_cols)


def fits_single_task(largest_group: int | None) -> bool:
    """Return whether the largest group is known to be small enough for a single task."""
    return largest_group is not None and largest_group <= WINDOW_ROWS


def with_window_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Add the `with_running_totals` columns using a plain window, for groups of bounded size."""
    group_window = Window.partitionBy(*by).orderBy(*order_by)
    running_window = group_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        count("*").over(running_window).alias("place"),
        count("*").over(full_window).alias("group_size"),
        *(F.sum(name).over(running_window).alias(f"running_{name}") for name in sums),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in sums),
    )


def rank_bin(num_bins: int = 10) -> Column:
    """Return the row's 0-based quantile bin. Use after `with_running_totals`.

    Bins are right-closed, with edges at evenly spaced ranks.
    """
    rank_range = greatest(col("group_size") - 1, lit(1))
    return greatest(
        ceil_div(num_bins * (col("place") - 1), rank_range) - 1, lit(0)
    ).cast("int")


def with_value_ranks(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add `<c>_dense_rank` and `<c>_mean_rank`, ascending, for columns without nulls.

    Only the distinct values are sorted. When their ranks are joined back, hot keys are salted by
    `customer_id`, with the number of salts proportional to the key's row count.
    """
    if fits_single_task(largest_group):
        for name in columns:
            window = Window.partitionBy(*by).orderBy(name)
            dense_rank = F.dense_rank().over(window).cast("long")
            mean_rank = (rank().over(window) + count("*").over(window)) / 2
            df = df.withColumns(
                {f"{name}_dense_rank": dense_rank, f"{name}_mean_rank": mean_rank}
            )
        return df

    df = df.withColumn("_group", struct(*by) if by else lit(0))
    unpivoted_df = df.select(
        "_group", stack_variants("column", "value", {name: name for name in columns})
    )
    value_counts = unpivoted_df.groupBy("_group", "column", "value").count()
    ranks = with_running_totals(
        value_counts, ["value"], ["_group", "column"], ["count"]
    )
    rows_per_salt = greatest(_HOT_KEY_FRACTION * col("total_count"), lit(WINDOW_ROWS))
    num_salts = ceil(col("count") / rows_per_salt)
    for name in columns:
        column_ranks = ranks.where(col("column") == name).select(
            "_group",
            col("value").alias(name),
            num_salts.alias("_salts"),
            col("place").alias(f"{name}_dense_rank"),
            (col("running_count") - (col("count") - 1) / 2).alias(f"{name}_mean_rank"),
        )
        join_keys = ["_group", name]
        flagged_df = join_summary(
            df,
            column_ranks.where(col("_salts") > 1).select(*join_keys, "_salts"),
            join_keys,
        )
        salted_df = flagged_df.withColumn(
            "_salt", or_zero(pmod(xxhash64("customer_id"), "_salts"))
        )
        salted_ranks = column_ranks.withColumn(
            "_salt", explode(sequence(lit(0), col("_salts") - 1))
        )
        df = salted_df.join(salted_ranks, [*join_keys, "_salt"]).drop("_salt", "_salts")
    return df.drop("_group")


class Shortlist(NamedTuple):
    """The rows left after pruning, and the maximum row count per group, if known."""

    rows: DataFrame
    largest_group: int | None


def prune_to_shortlist(
    df: DataFrame,
    score: str,
    weight: Column,
    weight_limit: Column | float,
    by: Sequence[str] = (),
    size: int | None = None,
) -> Shortlist:
    """Prune rows beyond a cumulative weight limit, in descending order of positive `score`.

    Every row preceded by at most `weight_limit` of weight is kept, so no selectable row is lost.
    A histogram over narrow score buckets finds the cutoff without sorting or shuffling rows.
    The limit may be a column with one value per group. `df` is read twice, unless its `size` is
    known to be too small to benefit from pruning.
    """
    if fits_single_task(size):
        return Shortlist(df, size)
    bucket = floor(log2(score) * _BUCKETS_PER_DOUBLING)
    histogram = df.groupBy(*by, bucket).agg(
        F.min(score).alias("lowest"),
        F.sum(weight).alias("weight"),
        count("*").alias("rows"),
        F.max(lit(weight_limit)).alias("allowance"),
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(desc("lowest"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoffs = (
        histogram.withColumn("spent", or_zero(F.sum("weight").over(preceding_window)))
        .where(col("spent") <= col("allowance"))
        .groupBy(*by)
        .agg(F.min("lowest").alias("_cut"), or_zero(F.sum("rows")).alias("_kept"))
    )
    joined_df, largest_group = join_summary_with_max_size(df, cutoffs, by, "_kept")
    return Shortlist(
        joined_df.where(col(score) >= col("_cut")).drop("_cut", "_kept"), largest_group
    )
