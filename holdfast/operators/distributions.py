"""Percentiles, quantile bins, histograms and rank correlation of finite values."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from holdfast.functions.numeric import ceil_div, floor_div, or_zero, safe_divide
from holdfast.functions.statistics import correlation_p_value, pearson, has_variation
from holdfast.operators.ordering import (
    with_running_totals,
    with_window_running_totals,
    with_value_ranks,
)
from holdfast.operators.summaries import join_summary, join_summary_with_max_size

MEDIAN = Fraction(1, 2)
# Log-scale buckets are about 0.3% wide, so a fixed number of them covers the range of doubles.
_BUCKETS_PER_DOUBLING = 256


def percentiles(
    df: DataFrame, column: str, quantiles: Sequence[Fraction], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact, linearly interpolated `percentiles` per group at the given `quantiles`.

    Spark's `percentile` holds a group's distinct values in one task, and `percentile_approx` takes
    minutes to merge the sketches of a few hundred tasks. Instead, a histogram first finds tight
    bounds for each percentile. Values outside these intervals are then clamped to a bound, which
    preserves ranks within the intervals, so only a small fraction of the rows is shuffled and
    sorted. `df` is scanned twice.
    """
    values = df.select(*by, col(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    with_bounds, max_group_size = join_summary_with_max_size(
        values, compute_percentile_bounds(values, quantiles, by), by, "inside"
    )
    when_clauses = " ".join(
        f"WHEN value <= highs[{i}] THEN greatest(value, lows[{i}])"
        for i in range(len(quantiles))
    )
    clamped = expr(f"CASE {when_clauses} ELSE element_at(highs, -1) END").alias("value")
    counts = with_bounds.groupBy(*by, clamped).agg(count("*").alias("rows"))
    return compute_percentiles_from_counts(counts, quantiles, by, max_group_size)


def compute_percentile_bounds(
    values: DataFrame, quantiles: Sequence[Fraction], by: Sequence[str] = ()
) -> DataFrame:
    """Compute sorted `lows` and `highs` bounding each group's percentiles of `value` in one pass.

    `inside` is an upper bound on the number of distinct values within these intervals.
    """
    bucket = floor(log2(F.abs("value")) * _BUCKETS_PER_DOUBLING)
    buckets = values.groupBy(
        *by, signum("value").alias("sign"), bucket.alias("band")
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("rows"),
    )
    max_distinct = when(col("low") == col("high"), 1).otherwise(col("rows"))
    bounds = (
        _find_interpolation_neighbours(
            with_window_running_totals(buckets, ["low"], by, ["rows"]), quantiles
        )
        .groupBy(*by, "index")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum(max_distinct).alias("rows"),
        )
    )
    return bounds.groupBy(*by).agg(
        sort_array(collect_list("low")).alias("lows"),
        sort_array(collect_list("high")).alias("highs"),
        or_zero(F.sum("rows")).alias("inside"),
    )


def compute_percentiles_from_counts(
    counts: DataFrame,
    quantiles: Sequence[Fraction],
    by: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Compute `percentiles` from a frequency table of each distinct `value` and its `rows`."""
    gap = F.max("value") - F.min("value")
    interpolated = F.min("value") + gap * F.max("remainder") / F.max("scale")
    return (
        _find_interpolation_neighbours(
            with_running_totals(counts, ["value"], by, ["rows"], largest_group),
            quantiles,
        )
        .groupBy(*by, "index")
        .agg(interpolated.alias("value"))
        .groupBy(*by)
        .agg(
            sort_array(collect_list(struct("index", "value")))["value"].alias(
                "percentiles"
            )
        )
    )


def _find_interpolation_neighbours(
    ranked: DataFrame, quantiles: Sequence[Fraction]
) -> DataFrame:
    """For each quantile `index`, return the one or two frequency rows surrounding its position.

    The interpolation weight is `remainder`/`scale`. Positions use integer arithmetic, so one that
    falls exactly on a row returns only that row.
    """
    scale = math.lcm(*(q.denominator for q in quantiles))
    scaled_quantiles = posexplode(lit([int(q * scale) for q in quantiles])).alias(
        "index", "share"
    )
    position = (col("total_rows") - 1) * col("share")
    return (
        ranked.select("*", scaled_quantiles)
        .where(col("running_rows") > floor_div(position, scale))
        .where(col("running_rows") - col("rows") <= ceil_div(position, scale))
        .withColumns({"remainder": position % scale, "scale": lit(scale)})
    )


def with_percentiles(
    df: DataFrame, column: str, quantiles: dict[str, Fraction], by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's percentiles of `column` as columns named by the keys of `quantiles`."""
    group_percentiles = percentiles(df, column, list(quantiles.values()), by)
    percentile_columns = [
        get("percentiles", index).alias(name) for index, name in enumerate(quantiles)
    ]
    return join_summary(df, group_percentiles.select(*by, *percentile_columns), by)


def with_deciles(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based `decile`, using right-closed bins with deduplicated edges.

    Equal values share a bin. A constant group has no bins, so its rows are dropped.
    """
    group_percentiles = percentiles(
        df, column, [Fraction(step, 10) for step in range(11)], by
    )
    edges = group_percentiles.select(*by, array_distinct("percentiles").alias("_edges"))
    num_edges_below = size(F.filter("_edges", lambda edge: edge < col(column)))
    return (
        join_summary(df, edges, by)
        .where(size("_edges") > 1)
        .withColumn("decile", greatest(num_edges_below - 1, lit(0)))
        .drop("_edges")
    )


def compute_decile_cut_points(
    df: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's nine inner decile cut points as rows, with its `customers` count."""
    group_percentiles = percentiles(
        df, column, [Fraction(step, 10) for step in range(1, 10)], by
    )
    with_counts = group_percentiles.join(
        df.groupBy(*by).agg(count(column).alias("customers")), list(by)
    )
    cut_points = with_counts.select(
        *by, "customers", posexplode("percentiles").alias("index", "cut_point")
    )
    return cut_points.select(
        *by, (10 * col("index") + 10).alias("pct"), "customers", "cut_point"
    )


def compute_histogram(
    df: DataFrame, column: str, bins: Column | int, by: Sequence[str]
) -> DataFrame:
    """Compute counts and densities in equal-width bins over each group's range, keeping empty bins.

    `bins` is a number or an aggregate expression. A constant group gets a range of width 1 centred
    on its value.
    """
    padding = when(has_variation(column), 0.0).otherwise(0.5)
    ranges = df.groupBy(*by).agg(
        (F.min(column) - padding).alias("low"),
        (F.max(column) + padding).alias("high"),
        lit(bins).cast("int").alias("bins"),
        count("*").alias("rows"),
        avg(column).alias("series_mean"),
    )
    low = col("low")
    span = col("high") - col("low")
    bins = col("bins")
    bin_index = least(
        floor(safe_divide(bins * (col(column) - low), span)), bins - 1
    ).cast("int")
    counts = (
        join_summary(df, ranges, by)
        .groupBy(*ranges.columns, bin_index.alias("bin"))
        .count()
        .groupBy(*ranges.columns)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(0), bins - 1)))
    )
    width = span / bins
    customer_count = or_zero(try_element_at("counts", "bin"))
    return counts.select(
        *by,
        "bin",
        (low + col("bin") * width).alias("bin_lower"),
        width.alias("width"),
        customer_count.alias("customers"),
        try_divide(customer_count, col("rows") * width).alias("density"),
        "series_mean",
    )


def spearman(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute Spearman's correlation and its `p_value` per group, using mean ranks for ties."""
    ranked = with_value_ranks(df.select(*by, "customer_id", x, y), [x, y], by)
    correlations = ranked.groupBy(*by).agg(
        pearson(f"{x}_mean_rank", f"{y}_mean_rank").alias("spearman"),
        count("*").alias("rows"),
    )
    return correlations.select(
        *by, "spearman", correlation_p_value("spearman", "rows").alias("p_value")
    )
