"""Budget-constrained selection of customers to target.

Methods:
    greedy: the longest affordable prefix by return per dollar; it never skips to a cheaper row.
    fair: greedy, then the remaining budget goes to segments that are below their minimum.
    optimal: the exact maximum of net value subject to the segment minimums. If the minimums are
        infeasible or the search exceeds memory, it falls back to `fair` and the status says why.

Candidates are ranked once per audience, regardless of the number of budgets. Each budget then
looks up the few rows around its break point, where it runs out, so work grows with candidates plus
budgets, not with their product.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    when,
)

from holdfast.errors import validate_choices
from holdfast.functions.numeric import flag, floor_div
from holdfast.functions.sql import quote_identifier
from holdfast.operators import quotas
from holdfast.operators.candidates import CampaignRules, is_profitable
from holdfast.operators.ordering import with_running_totals, prune_to_shortlist
from holdfast.operators.reshaping import explode_over_values
from holdfast.operators.summaries import (
    join_summary,
    broadcast_if_small,
    create_local_dataframe,
    collect_if_small,
)
from holdfast.sources.scratch import materialise, materialise_with_metrics

METHODS = ("greedy", "fair", "optimal")
_MAX_COST_UNITS = 2**62
_BUDGETS_PER_TASK = 50


def validate_budgets(budgets: Sequence[float]) -> None:
    """Raise ValueError unless `budgets` is a non-empty list of unique, positive, finite numbers."""
    if not budgets or not all(0 < budget < math.inf for budget in budgets):
        raise ValueError(f"budgets must be positive and finite, not {list(budgets)}")
    if len(set(budgets)) < len(budgets):
        raise ValueError(f"budgets must differ, unlike {list(budgets)}")


def greedy_sort_order() -> list[Column]:
    """Return the greedy sort order: highest return per dollar first, ties broken by lowest id."""
    return [desc("bang_per_buck"), asc("customer_id")]


def select_top_candidates(
    candidates: DataFrame, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` profitable candidates by return per dollar, with their rank in `place`."""
    shortlist = prune_to_shortlist(
        candidates.where(is_profitable()), "bang_per_buck", lit(1), n - 1, by
    )
    return with_running_totals(shortlist.rows, greedy_sort_order(), by).where(
        col("place") <= n
    )


def select_greedy_prefix(
    candidates: DataFrame,
    budgets: Sequence[float],
    by: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Select greedily per budget, adding `place` and `running_cost`. Supports arbitrary costs."""
    validate_budgets(budgets)
    profitable = candidates.where(is_profitable())
    shortlist = prune_to_shortlist(
        profitable, "bang_per_buck", col("treatment_cost"), max(budgets), by, size
    )
    exploded = explode_over_values(shortlist.rows, "budget", budgets).withColumn(
        "cost", col("treatment_cost")
    )
    ranked = with_running_totals(
        exploded,
        greedy_sort_order(),
        [*by, "budget"],
        ["cost"],
        shortlist.largest_group,
    )
    selected = ranked.where(col("running_cost") <= col("budget"))
    return selected.select("budget", *candidates.columns, "place", "running_cost")


@dataclass(frozen=True)
class Selections:
    """The result of `select` for every audience, `method` and `budget`.

    Attributes:
        queue: The shortlisted candidates, ranked per audience and method.
        quotas: The number of top-ranked candidates to take per selection and segment.
        largest: An upper bound on the number of customers in any one selection.
    """

    queue: DataFrame
    quotas: DataFrame
    by: tuple[str, ...]
    rules: CampaignRules
    largest: int

    def pinned(self) -> "Selections":
        """Return a copy with the quotas materialised for reuse."""
        return replace(self, quotas=materialise(self.quotas))

    def members(self) -> DataFrame:
        """Return a row per selection and customer; `topped_up` flags rows past the greedy prefix."""
        rank = col("segment_place")
        joined = self.queue.join(
            broadcast_if_small(self.quotas), [*self.by, "method", "segment"]
        )
        return (
            joined.where(rank <= col("quota"))
            .withColumn("topped_up", rank > col("affordable"))
            .drop("quota", "quota_value", "affordable", "segment_place")
        )

    def totals(self) -> DataFrame:
        """Return one row of totals per selection, computed from the quotas alone.

        An audience without a profitable candidate has no rows.
        """
        quota, segment = col("quota"), col("segment")
        cost = _lookup_segment_value(
            self.rules, [float(s.cost) for s in self.rules.segments]
        )
        return self.quotas.groupBy(*self.by, "method", "budget", "status").agg(
            F.sum(quota).alias("customers"),
            F.sum(quota * cost).alias("total_cost"),
            F.sum("quota_value").alias("gross_value"),
            *(
                F.sum(quota * flag(segment == s.name)).alias(f"{s.name}_count")
                for s in self.rules.segments
            ),
        )


def select(
    candidates: DataFrame,
    budgets: Sequence[float] | DataFrame,
    methods: Sequence[str] = ("optimal",),
    by: Sequence[str] = (),
    rules: CampaignRules = CampaignRules(),
    cheapest_first: bool = False,
    size: int | None = None,
) -> Selections:
    """Select customers for each audience (a group of `by`), method and budget.

    `candidates` are priced by `rules` and are read twice, so materialise them first. `budgets` is a
    list for all audiences, or a DataFrame of distinct `by` and `budget` rows. Ties between optimal
    selections are broken by lowest ids or, with `cheapest_first`, by lowest cost. `size` is an
    upper bound on the number of candidates, if known.
    """
    validate_choices("method", methods, METHODS)
    tariff = quotas.Tariff.of(rules, cheapest_first)
    keys = [*by, "method"]
    if isinstance(budgets, DataFrame):
        limits, max_budget, num_budgets = _get_budget_limits(budgets, by)
        ranked = materialise(
            _rank_candidates(
                join_summary(candidates, limits, by), methods, by, rules, size
            )
        )
        break_points = _join_break_points(ranked, budgets, methods, by, tariff)
    else:
        validate_budgets(budgets)
        max_budget = max(budgets)
        num_budgets = len(budgets)
        candidates_with_limit = candidates.withColumn(
            "highest_budget", lit(float(max_budget))
        )
        ranked = materialise(
            _rank_candidates(candidates_with_limit, methods, by, rules, size)
        )
        break_points = _scan_break_points(ranked, budgets, tariff)

    # Start with a narrow search: costly offers at irregular prices can shift the optimum far, but rarely do.
    while True:
        marginal_rows = _get_marginal_rows(ranked, break_points, keys, tariff)
        quotas_df = _solve_segment_quotas(
            marginal_rows, [*keys, "budget"], tariff, num_budgets
        )
        if tariff.reach_is_proven:
            break
        quotas_df, metrics = materialise_with_metrics(
            quotas_df, open=count_if(col("status") == quotas.UNPROVEN)
        )
        if not metrics["open"]:
            break
        tariff = tariff.widened()
    max_selection_size = (
        int(max_budget // min(segment.cost for segment in rules.segments)) + 1
    )
    ranked_candidates = ranked.select(*candidates.columns, "method", "segment_place")
    return Selections(
        ranked_candidates, quotas_df, tuple(by), rules, max_selection_size
    )


def _get_budget_limits(
    budgets: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, float, int]:
    """Return each audience's `highest_budget`, the overall maximum, and the number of budgets."""
    max_budget = F.max("budget").alias("highest_budget")
    limits = budgets.groupBy(*by).agg(max_budget, count("*").alias("n"))
    if (rows := collect_if_small(limits)) is None:
        return (
            limits.drop("n"),
            *limits.agg(F.max("highest_budget"), F.sum("n")).first(),
        )
    limits = create_local_dataframe(budgets.sparkSession, rows, limits.schema).drop("n")
    return (
        limits,
        max([0, *(r.highest_budget or 0 for r in rows)]),
        sum(r.n for r in rows),
    )


def _lookup_segment_value(
    rules: CampaignRules, values: Sequence[Column | float]
) -> Column:
    """Look up the value for each row's segment; `values` is ordered like `rules.segments`."""
    pairs = zip(rules.segments, values, strict=True)
    return coalesce(*(when(col("segment") == s.name, value) for s, value in pairs))


def _rank_candidates(
    candidates: DataFrame,
    methods: Sequence[str],
    by: Sequence[str],
    rules: CampaignRules,
    size: int | None,
) -> DataFrame:
    """Rank by return per dollar, with running totals of spend and per-segment count and value."""
    cost = col("treatment_cost")
    value = col("incremental_value")
    min_quota_cost = rules.min_per_segment * max(
        segment.cost for segment in rules.segments
    )
    spend_limit = greatest("highest_budget", lit(float(min_quota_cost)))
    shortlist = prune_to_shortlist(
        candidates.where(is_profitable()),
        "bang_per_buck",
        cost,
        spend_limit,
        [*by, "segment"],
        size,
    )

    # Different values can round to the same ratio; for `optimal`, the remainder ranks the higher first.
    is_optimal = col("method") == "optimal"
    value_per_dollar = value / cost
    sort_order = [
        when(is_optimal, value_per_dollar).otherwise(col("bang_per_buck")).desc(),
        when(is_optimal, value - value_per_dollar * cost).desc(),
        "customer_id",
    ]
    indices = range(len(rules.segments))
    sum_exprs = {
        "units": _lookup_segment_value(
            rules, list(quotas.Tariff.of(rules).units.values())
        )
    }
    for index, segment in enumerate(rules.segments):
        in_segment = flag(col("segment") == segment.name)
        sum_exprs |= {f"count{index}": in_segment, f"value{index}": in_segment * value}
    exploded = explode_over_values(shortlist.rows, "method", methods).withColumns(
        sum_exprs
    )
    max_group_size = (
        None
        if shortlist.largest_group is None
        else shortlist.largest_group * len(indices)
    )
    max_group_size = min(
        (bound for bound in (max_group_size, size) if bound is not None), default=None
    )
    running_counts = [col(f"running_count{index}") for index in indices]
    return with_running_totals(
        exploded, sort_order, [*by, "method"], list(sum_exprs), max_group_size
    ).select(
        *candidates.columns,
        "method",
        "units",
        "running_units",
        (col("place") == col("group_size")).alias("is_last"),
        array(*running_counts).alias("counts"),
        _lookup_segment_value(rules, running_counts).alias("segment_place"),
        _lookup_segment_value(rules, [col(f"running_value{i}") for i in indices]).alias(
            "segment_value"
        ),
    )


def _with_budget_units(budgets: DataFrame, tariff: quotas.Tariff) -> DataFrame:
    """Add `funds`, the `budget` converted to whole cost units."""
    budget_units = col("budget") * tariff.step.denominator / tariff.step.numerator
    # Correct for floating-point error: 19.99 dollars converts to just under 1,999 cents.
    adjusted_units = budget_units * (1 + 2**-51)
    return budgets.withColumn(
        "funds", floor(least(adjusted_units, lit(float(_MAX_COST_UNITS))))
    )


def _is_break_point() -> Column:
    """Match the first row whose running cost exceeds `funds`, or the last row if none does."""
    previous_rows_fit = col("funds") >= col("running_units") - col("units")
    return previous_rows_fit & (col("is_last") | (col("funds") < col("running_units")))


def _scan_break_points(
    ranked: DataFrame, budgets: Sequence[float], tariff: quotas.Tariff
) -> DataFrame:
    """Find the break points for a short list of budgets in one scan of the ranked candidates."""
    exploded = explode_over_values(
        ranked, "budget", [float(budget) for budget in budgets]
    )
    return _with_budget_units(exploded, tariff).where(_is_break_point())


def _join_break_points(
    ranked: DataFrame,
    budgets: DataFrame,
    methods: Sequence[str],
    by: Sequence[str],
    tariff: quotas.Tariff,
) -> DataFrame:
    """Find the break points for any number of budgets with a bucketed range join.

    Running spend is split into buckets as wide as the highest offer cost, which makes this an
    equi-join: the break point row starts in the budget's bucket or the previous one. Budgets that
    reach an audience's last row are matched in a separate join against only the last rows.
    """
    budgets_with_units = _with_budget_units(budgets, tariff)
    bucket = floor_div("funds", tariff.dearest)
    start_units = col("running_units") - col("units")
    bucketed = ranked.where(~col("is_last")).withColumn(
        "band", floor_div(start_units, tariff.dearest)
    )
    probes = budgets_with_units.withColumn("band", explode(array(bucket, bucket - 1)))
    bucket_matches = bucketed.join(probes, [*by, "band"]).drop("band")

    last_row_matches = join_summary(
        explode_over_values(budgets_with_units, "method", methods),
        ranked.where("is_last"),
        [*by, "method"],
    )
    return bucket_matches.unionByName(last_row_matches).where(_is_break_point())


def _get_marginal_rows(
    ranked: DataFrame,
    break_points: DataFrame,
    keys: Sequence[str],
    tariff: quotas.Tariff,
) -> DataFrame:
    """Return the rows a method might add to or drop from the prefix, per budget and segment."""
    segment_counts = inline(arrays_zip(lit(list(tariff.units)), "counts"))
    over_budget_segment = when(
        col("funds") < col("running_units"), col("segment")
    ).alias("unpaid")
    break_points = break_points.select(
        *keys, "budget", "funds", "counts", over_budget_segment
    )
    prefix_count = col("count") - flag(col("segment") == col("unpaid"))
    search_radius = when(col("method") == "optimal", tariff.reach).otherwise(
        max(tariff.minimum, 1)
    )
    ranks = sequence(
        greatest(prefix_count - search_radius, lit(1)), prefix_count + search_radius
    )
    probes = break_points.select("*", segment_counts.alias("segment", "count")).select(
        *keys,
        "budget",
        "funds",
        "segment",
        prefix_count.alias("affordable"),
        explode(ranks).alias("segment_place"),
    )
    join_keys = [*keys, "segment", "segment_place"]
    value_cols = ("segment_value", "customer_id", "bang_per_buck", "incremental_value")
    return probes.join(ranked.select(*join_keys, *value_cols), join_keys)


def _solve_segment_quotas(
    marginal_rows: DataFrame, keys: list[str], tariff: quotas.Tariff, num_budgets: int
) -> DataFrame:
    """Solve each selection, returning its `status` and each segment's `quota` and quota value."""

    def solve_group(table: pa.Table) -> pa.Table:
        return quotas.solve_quotas(table, keys, tariff)

    key_schema = ", ".join(
        f"{quote_identifier(name)} {dtype}"
        for name, dtype in marginal_rows.select(*keys).dtypes
    )
    # Work scales with `num_budgets`, not data size, so these small partitions must not be coalesced.
    num_partitions = min(
        num_budgets // _BUDGETS_PER_TASK,
        marginal_rows.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = (
        marginal_rows.repartition(num_partitions, *keys)
        if num_partitions > 1
        else marginal_rows
    )
    return partitioned.groupBy(*keys).applyInArrow(
        solve_group, f"{key_schema}, {quotas.QUOTA_SCHEMA}"
    )
