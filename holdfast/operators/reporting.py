"""Campaign reporting tables for management, the dashboard and the CRM."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    format_string,
    greatest,
    least,
    lit,
    min_by,
    mode,
    struct,
    try_divide,
    when,
)

from holdfast.functions.numeric import ceil_div, floor_div, or_zero, safe_divide
from holdfast.operators.candidates import CampaignRules, price_at_flat_cost
from holdfast.operators.distributions import with_deciles
from holdfast.operators.ordering import with_running_totals, with_value_ranks
from holdfast.operators.reshaping import explode_over_values, stack_variants
from holdfast.operators.sampling import random_subset
from holdfast.operators.selection import greedy_sort_order
from holdfast.operators.summaries import join_summary
from holdfast.settings import FLAT_COST

# A budget is oversized if total candidate value is less than this fraction of it.
MIN_VALUE_TO_BUDGET_RATIO = 0.15
# Suggested budget as a fraction of total candidate value.
SUGGESTED_BUDGET_SHARE = 0.2
# Dashboard limits: rows per page, points per curve, and customers per stratum.
PAGE_SIZE = 10
CURVE_POINTS = 2000
STRATEGY_SAMPLE_SIZES = {"sleeping_dog": 500, "other": 2000}


def _selection_aggregates() -> list[Column]:
    return [
        count("*").alias("customers"),
        or_zero(F.sum("treatment_cost")).alias("total_cost"),
        or_zero(F.sum("incremental_value")).alias("gross_value"),
    ]


def aggregate_selections(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `customers`, `total_cost` and `gross_value` per group."""
    return members.groupBy(*by).agg(*_selection_aggregates())


def fill_missing_totals(base_df: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join `totals` to `base_df` on their shared columns, filling missing totals with 0."""
    join_keys = [name for name in base_df.columns if name in totals.columns]
    return base_df.join(totals, join_keys, "left").fillna(
        0, [c for c in totals.columns if c not in join_keys]
    )


def with_roi_metrics(totals: DataFrame) -> DataFrame:
    """Add `net_value`, net and gross return per dollar, and `cost_per_customer`; 0 if empty."""
    net_value = col("gross_value") - col("total_cost")
    return totals.withColumns(
        {
            "net_value": net_value,
            "roi_ratio": safe_divide(net_value, "total_cost"),
            "value_per_dollar": safe_divide("gross_value", "total_cost"),
            "cost_per_customer": safe_divide("total_cost", "customers"),
        }
    )


def compare_budgets_to_value(
    candidates: DataFrame, budgets: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compare each budget with the total incremental value of the candidates."""
    pools = candidates.groupBy(*by).agg(
        count("*").alias("candidates"),
        or_zero(F.sum("incremental_value")).alias("pool_value"),
    )
    pool_value = col("pool_value")
    return explode_over_values(
        pools, "budget", [float(budget) for budget in budgets]
    ).withColumns(
        {
            "budget_oversized": col("budget") > pool_value / MIN_VALUE_TO_BUDGET_RATIO,
            "suggested_budget": SUGGESTED_BUDGET_SHARE * pool_value,
            "budget_to_value": try_divide("budget", pool_value),
        }
    )


def summarise_campaign(
    candidates: DataFrame,
    members: DataFrame,
    budgets: Sequence[float],
    by: Sequence[str] = (),
    rules: CampaignRules = CampaignRules(),
) -> DataFrame:
    """Compare greedy and optimal metrics and report budget utilisation per audience and budget.

    `members` holds the selections of the methods `fair` (reported as greedy) and `optimal`.
    """
    cost = col("treatment_cost")
    value = col("incremental_value")
    method_filters = {
        "greedy": col("method") == "fair",
        "optimal": col("method") == "optimal",
    }
    metrics = {"customers": lit(1), "cost": cost, "gross": value, "net": value - cost}
    aggregates = [
        F.sum(when(condition, metric)).alias(f"{label}_{name}")
        for label, condition in method_filters.items()
        for name, metric in metrics.items()
    ]
    for name, metric in {"clv": col("clv"), "value": value}.items():
        greedy_metric = when(method_filters["greedy"], metric)
        aggregates += [
            F.min(greedy_metric).alias(f"min_{name}"),
            F.max(greedy_metric).alias(f"max_{name}"),
        ]
    for segment in rules.segments:
        in_segment = method_filters["optimal"] & (col("segment") == segment.name)
        aggregates.append(count_if(in_segment).alias(f"{segment.name}_count"))
    totals = members.groupBy(*by, "budget").agg(*aggregates)
    roi = {
        label: safe_divide(f"{label}_net", f"{label}_cost") for label in method_filters
    }
    return fill_missing_totals(
        compare_budgets_to_value(candidates, budgets, by), totals
    ).withColumns(
        {
            "greedy_roi": roi["greedy"],
            "optimal_roi": roi["optimal"],
            "greedy_value_per_dollar": safe_divide("greedy_gross", "greedy_cost"),
            "optimal_value_per_dollar": safe_divide("optimal_gross", "optimal_cost"),
            "roi_diff": roi["optimal"] - roi["greedy"],
            "net_diff": F.round(col("optimal_net") - col("greedy_net"), 2),
            "customer_diff": col("optimal_customers") - col("greedy_customers"),
            "budget_used_pct": 100 * col("optimal_cost") / col("budget"),
        }
    )


def summarise_segments(
    members: DataFrame, by: Sequence[str] = ("budget",)
) -> DataFrame:
    """Summarise customers, cost, return, and customer and spend share per selection and segment."""
    segments = members.groupBy(*by, "segment").agg(
        count("*").alias("customers"),
        avg("clv").alias("avg_clv"),
        avg("tau_hat").alias("avg_uplift"),
        avg("bang_per_buck").alias("avg_bang_per_buck"),
        F.sum("treatment_cost").alias("total_cost"),
        F.sum("incremental_value").alias("total_value"),
    )
    selection_window = Window.partitionBy(*by)
    return segments.withColumns(
        {
            "value_per_dollar": col("total_value") / col("total_cost"),
            "customer_share": col("customers")
            / F.sum("customers").over(selection_window),
            "spend_share": col("total_cost")
            / F.sum("total_cost").over(selection_window),
        }
    )


def compute_kpis(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute spend, return and profit per selection, with a verdict and a recommendation."""
    primary_segment = mode("segment", deterministic=True).alias("primary_segment")
    metrics = with_roi_metrics(
        members.groupBy(*by).agg(*_selection_aggregates(), primary_segment)
    )
    gross_roi = col("value_per_dollar")
    verdict = (
        when(gross_roi > 3, "high").when(gross_roi > 1, "profitable").otherwise("low")
    )
    recommendation = format_string(
        "Target %d customers, led by segment %s, for an expected net profit of $%.2f.",
        "customers",
        coalesce("primary_segment", lit("none")),
        "net_value",
    )
    return metrics.select(
        *by,
        "customers",
        (0.0 - col("total_cost")).alias("invested"),
        col("gross_value").alias("gross_return"),
        col("net_value").alias("net_profit"),
        "value_per_dollar",
        col("cost_per_customer").alias("avg_cost"),
        verdict.alias("verdict"),
        "primary_segment",
        recommendation.alias("recommendation"),
    )


def build_profit_bridge(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot spend, gross return and net profit into the steps of a waterfall chart."""
    steps = {name: name for name in ("invested", "gross_return", "net_profit")}
    return compute_kpis(members, by).select(
        *by, stack_variants("step", "amount", steps), "verdict"
    )


def build_target_list(
    members: DataFrame, by: Sequence[str] = ("budget",), largest: int | None = None
) -> DataFrame:
    """Build the CRM target list, ranked by return per dollar and paginated per segment.

    `largest` is an upper bound on the number of customers in one selection, if known.
    """
    keyed_df = members.withColumn(
        "wait", -col("incremental_value") / col("treatment_cost")
    )
    ranked = with_running_totals(
        keyed_df, ["wait", "customer_id"], [*by, "segment"], largest_group=largest
    )
    return with_value_ranks(ranked, ["wait"], by, largest).select(
        *by,
        "customer_id",
        "clv",
        "tau_hat",
        "incremental_value",
        "treatment_cost",
        "segment",
        lit("target").alias("treatment_recommendation"),
        col("wait_dense_rank").alias("priority_score"),
        ceil_div("place", PAGE_SIZE).alias("segment_page"),
    )


def get_target_page(targets: DataFrame, segment: str, page: int = 1) -> DataFrame:
    """Return one page of a segment's target list, in priority order."""
    on_page = (col("segment") == segment) & (col("segment_page") == page)
    return targets.where(on_page).orderBy("priority_score", "customer_id")


def compute_spend_gain_curve(candidates: DataFrame, spend: float) -> DataFrame:
    """Compute cumulative cost and value shares in greedy order; flag the row nearest `spend`."""
    ranked = with_running_totals(
        candidates, greedy_sort_order(), sums=["treatment_cost", "incremental_value"]
    )
    distance = F.abs(col("running_treatment_cost") - spend)
    cutoff_df = ranked.agg(min_by("place", struct(distance, "place")).alias("cutoff"))
    return join_summary(ranked, cutoff_df).select(
        "customer_id",
        "place",
        try_divide("running_treatment_cost", "total_treatment_cost").alias(
            "cost_share"
        ),
        try_divide("running_incremental_value", "total_incremental_value").alias(
            "value_share"
        ),
        (col("place") == col("cutoff")).alias("is_cutoff"),
    )


def compute_population_gain_curve(
    customers: DataFrame,
    budget: float,
    cost: float = FLAT_COST,
    num_points: int | None = CURVE_POINTS,
) -> DataFrame:
    """Compute the cumulative gain curve by descending incremental value, with a random baseline.

    Metrics are computed over all customers. For display, the curve is then downsampled to about
    `num_points` evenly spaced ranks plus the last rank within budget; None keeps all rows.
    """
    customer_values = price_at_flat_cost(customers, cost).select(
        "customer_id",
        "treatment_cost",
        col("incremental_value").alias("value"),
        F.abs("incremental_value").alias("size"),
    )
    rank = col("place")
    n = col("group_size")
    total_abs_value = col("total_size")
    is_cutoff = rank == least(n, floor(budget / col("treatment_cost")))
    curve = with_running_totals(
        customer_values, [desc("value"), "customer_id"], sums=["value", "size"]
    )
    if num_points is not None:
        stride = greatest(floor_div(n, num_points - 1), lit(1))
        curve = curve.where(is_cutoff | ((rank - 1) % stride == 0))
    return curve.where(total_abs_value > 0).select(
        "place",
        (100 * rank / n).alias("population_pct"),
        (100 * col("running_value") / total_abs_value).alias("captured_pct"),
        (100 * rank * (col("total_value") / n) / total_abs_value).alias("random_pct"),
        is_cutoff.alias("is_cutoff"),
    )


def sample_strategy_groups(
    customers: DataFrame,
    selected: DataFrame | None = None,
    sample_sizes: Mapping[str, int] = STRATEGY_SAMPLE_SIZES,
) -> DataFrame:
    """Draw a deterministic stratified sample of "sleeping dogs" (negative uplift) and others.

    `sleeping_dog_pct` is the share of all customers, including unscored ones, with negative uplift.
    If given, the `selected` customers are appended as a separate stratum.
    """
    tau = col("tau_hat")
    stratum = when(tau < 0, "sleeping_dog").when(tau >= 0, "other")
    strata = customers.withColumn("stratum", stratum)
    counts = Counter(dict(strata.groupBy("stratum").count().collect()))
    samples = [
        random_subset(strata.where(stratum == name), size, counts[name], "strategy")
        for name, size in sample_sizes.items()
    ]
    if selected is not None:
        samples.append(
            selected.select(*customers.columns, lit("selected").alias("stratum"))
        )
    sleeping_dog_pct = 100 * counts["sleeping_dog"] / max(counts.total(), 1)
    return reduce(DataFrame.unionByName, samples).withColumn(
        "sleeping_dog_pct", lit(sleeping_dog_pct)
    )


def compute_decile_profile(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute customer count and mean uplift, CLV and incremental value per uplift decile."""
    return (
        with_deciles(candidates, "tau_hat", by)
        .groupBy(*by, "decile")
        .agg(
            count("*").alias("customers"),
            avg("tau_hat").alias("avg_uplift"),
            avg("clv").alias("avg_clv"),
            avg("incremental_value").alias("avg_incremental_value"),
        )
    )
