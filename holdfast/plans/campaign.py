"""Campaign planning from upstream uplift and customer lifetime value (CLV) scores."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count_if, floor, isnotnull, when

from holdfast.functions.numeric import finite_or_null
from holdfast.operators import (
    candidates,
    context,
    knapsack,
    reporting,
    scores,
    selection,
    whatif,
)
from holdfast.operators.candidates import CampaignRules
from holdfast.operators.compatibility import check_input_compatibility
from holdfast.operators.distributions import compute_decile_cut_points
from holdfast.operators.quotas import FALLBACK_REASONS
from holdfast.operators.reshaping import stack_variants
from holdfast.operators.summaries import create_local_dataframe
from holdfast.plans import inputs
from holdfast.settings import DEFAULT_BUDGET
from holdfast.sources import deliveries
from holdfast.sources.scratch import materialise, materialise_with_count
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import publish

log = logging.getLogger(__name__)

# Required columns for campaign planning, by input table.
CAMPAIGN_INPUTS = {
    "subscribers": (*inputs.KEYS, *context.INPUTS),
    "uplift_scores": (
        "customer_id",
        "model_name",
        "tau_hat",
        "tau_se",
        *scores.SCORE_ORDER,
    ),
    "clv_scores": (*inputs.KEYS, "predicted_clv"),
}
# List price per offer for each segment, in dollars.
LIST_PRICES = {"new": 9.99, "mid": 7.99, "long": 4.99}
_PRICING_COLUMNS = ("segment", "treatment_cost", "incremental_value")


def _load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(
        inputs.load_priced_candidates(TableCatalog(spark, data_dir)).drop("tau_se")
    )


def _load_profitable_candidates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    """Return the profitable candidates, the only ones eligible for selection, and their count."""
    candidates_df = inputs.load_priced_candidates(TableCatalog(spark, data_dir)).drop(
        "tau_se"
    )
    return materialise_with_count(candidates_df.where(candidates.is_profitable()))


def _run_selection(
    spark: SparkSession, data_dir: str, budget: float, **options
) -> selection.Selections:
    """Select candidates within the budget, using the optimal method unless set in `options`."""
    candidates_df, row_count = _load_profitable_candidates(spark, data_dir)
    return selection.select(candidates_df, [budget], size=row_count, **options)


def input_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers with missing or invalid uplift or CLV scores per study group and model."""
    catalog = TableCatalog(spark, data_dir)
    catalog.require(CAMPAIGN_INPUTS)
    return check_input_compatibility(
        catalog.distinct("subscribers", "study_group"),
        catalog.raw("uplift_scores"),
        inputs.load_customer_values(catalog, "study_group"),
    )


def customer_base_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's usage, price elasticity and churn probability without an offer."""
    return context.with_context(
        inputs.load_context_inputs(TableCatalog(spark, data_dir))
    ).select(
        "customer_id", "is_monthly", "usage_intensity", "price_elasticity", "base_churn"
    )


def _load_capped_candidates(
    spark: SparkSession, data_dir: str, model: str = "dr_learner"
) -> DataFrame:
    catalog = TableCatalog(spark, data_dir)
    scored_df = inputs.with_scores(inputs.load_context_inputs(catalog), catalog, model)
    capped_df = candidates.cap_uplift_by_base_churn(
        scored_df.dropna(subset=["tau_hat", "clv"])
    )
    columns = (
        *inputs.KEYS,
        "base_churn",
        "tau_hat",
        "clv",
        *_PRICING_COLUMNS,
        "bang_per_buck",
    )
    return materialise(candidates.add_offer_pricing(capped_df).select(*columns))


def campaign_candidates(
    spark: SparkSession, data_dir: str, model: str = "dr_learner"
) -> DataFrame:
    """Price offers for subscribers with uplift and CLV scores, capping uplift by base churn."""
    return candidates.require_candidates(
        _load_capped_candidates(spark, data_dir, model)
    )


def segment_gain_for_budget(
    spark: SparkSession, data_dir: str, budget: float = 2500
) -> DataFrame:
    """Aggregate the greedy selection's customer count, cost and value by segment."""
    selected_df = selection.select_greedy_prefix(
        _load_capped_candidates(spark, data_dir), [budget]
    )
    return reporting.with_roi_metrics(
        reporting.aggregate_selections(selected_df, ["segment"])
    ).select("segment", "customers", "total_cost", "gross_value", "net_value")


def risk_adjusted_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's conservative uplift and value, adjusted for standard error."""
    return candidates.add_risk_adjusted_uplift(
        inputs.load_priced_candidates(TableCatalog(spark, data_dir))
    ).select(
        "customer_id",
        col("tau_hat").alias("tau"),
        "clv",
        "tau_se",
        "se_assumed",
        "tau_conservative",
        "conservative_value",
    )


def scenario_net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net value of treating each candidate under four business scenarios."""
    return candidates.compute_scenario_net_values(_load_candidates(spark, data_dir))


def greedy_select(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budgets: Sequence[float] = (DEFAULT_BUDGET, 50_000),
) -> DataFrame:
    """Select customers by descending return per dollar until each budget is exhausted."""
    candidates_df, row_count = _load_profitable_candidates(spark, data_dir)
    selected_df = selection.select_greedy_prefix(candidates_df, budgets, size=row_count)
    with publish(spark, output) as output_dir:
        return (output_dir / "selection").write_csv(
            selected_df.select(
                "budget", "customer_id", "place", *_PRICING_COLUMNS, "running_cost"
            )
        )


def fair_select(
    spark: SparkSession, data_dir: str, budget: float = DEFAULT_BUDGET
) -> DataFrame:
    """Run greedy selection per study group, adding customers so every segment is represented."""
    selections = _run_selection(
        spark, data_dir, budget, methods=["fair"], by=["study_group"]
    )
    return selections.members().select(
        "study_group", "customer_id", *_PRICING_COLUMNS, "topped_up"
    )


def optimal_select(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: float = DEFAULT_BUDGET,
) -> DataFrame:
    """Return all candidates, flagging the most profitable subset within budget as `selected`."""
    candidates_df, row_count = materialise_with_count(
        inputs.load_priced_candidates(TableCatalog(spark, data_dir)).drop("tau_se")
    )
    selections = selection.select(candidates_df, [budget], size=row_count)
    quota_rows = selections.quotas.collect()
    for status in {row.status for row in quota_rows} & FALLBACK_REASONS.keys():
        log.warning(
            "falling back to greedy at %s, since %s", budget, FALLBACK_REASONS[status]
        )
    columns = ["customer_id", col("tau_hat").alias("tau"), "clv", *_PRICING_COLUMNS]
    quotas_df = create_local_dataframe(spark, quota_rows, selections.quotas.schema)
    selected_df = replace(selections, quotas=quotas_df).members()
    with publish(spark, output) as output_dir:
        (output_dir / "selection").write_csv(selected_df.select(*columns, "status"))
    joined_df = candidates_df.join(
        selected_df.select("customer_id", "status"), "customer_id", "left"
    )
    return joined_df.select(*columns, isnotnull("status").alias("selected"))


def _lookup_segment_price(prices: Mapping[str, float]) -> Column:
    return coalesce(*(when(col("segment") == s, float(p)) for s, p in prices.items()))


def priced_offer_select(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: float = DEFAULT_BUDGET,
    cost: Column | Mapping[str, float] | None = None,
) -> DataFrame:
    """Select the most profitable targets per study group, with individually priced offers.

    `cost` is in dollars, to the cent: either a segment-to-price mapping or a column expression over
    `monthly_charges`, `clv` and `segment`. It defaults to a 10% discount on one monthly bill.
    """
    selection.validate_budgets([budget])
    if cost is None:
        cost = ceil(10 * finite_or_null("monthly_charges")) / 100
    elif isinstance(cost, Mapping):
        cost = _lookup_segment_price(cost)
    catalog = TableCatalog(spark, data_dir)
    group_keys = ["study_group"]
    scored_df = inputs.with_scores(
        catalog.distinct("subscribers", *group_keys, "monthly_charges"), catalog
    )
    offers_df = candidates.add_offer_pricing(
        candidates.filter_by_min_uplift(scored_df)
    ).withColumn("treatment_cost", cost)
    result_df = knapsack.select_priced_offers(
        offers_df.select(*inputs.KEYS, *_PRICING_COLUMNS), budget, group_keys
    )
    result_df = knapsack.with_campaign_net(
        materialise(result_df), group_keys
    ).withColumnRenamed("treatment_cost", "cost")
    with publish(spark, output) as output_dir:
        (output_dir / "selection").write_csv(
            result_df.where("selected").drop("selected")
        )
    return result_df.drop("fallback_reason")


def list_price_select(
    spark: SparkSession,
    data_dir: str,
    budget: float = DEFAULT_BUDGET,
    prices: Mapping[str, float] = LIST_PRICES,
) -> DataFrame:
    """Select the most profitable offers at list prices, with values floored to whole dollars.

    Intended for scores that are only reliable to the dollar. Customers with the same segment and
    value tie and form a tier. Returns the number of `offers` and the number `selected` per tier.
    """
    candidates_df = inputs.load_priced_candidates(
        TableCatalog(spark, data_dir)
    ).withColumns(
        {
            "treatment_cost": _lookup_segment_price(prices),
            "incremental_value": floor("incremental_value"),
        }
    )
    offers_df = candidates_df.select("customer_id", *_PRICING_COLUMNS)
    result_df = knapsack.with_campaign_net(
        materialise(knapsack.select_priced_offers(offers_df, budget))
    )
    return result_df.groupBy(*_PRICING_COLUMNS, "status", "campaign_net").agg(
        F.count("*").alias("offers"), count_if("selected").alias("selected")
    )


def top_candidates(
    spark: SparkSession, data_dir: str, count: int = 50_000
) -> DataFrame:
    """Return the top `count` profitable candidates by return per dollar."""
    candidates_df, _ = _load_profitable_candidates(spark, data_dir)
    return selection.select_top_candidates(candidates_df, count).select(
        "customer_id", "place", "segment", "incremental_value", "bang_per_buck"
    )


def budget_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate greedy and optimal targeting at 24 budgets and flag where profit peaks."""
    candidates_df, _ = _load_profitable_candidates(spark, data_dir)
    with publish(spark, output) as output_dir:
        return (output_dir / "budget_sweep").write_csv(
            whatif.budget_sweep(candidates_df)
        )


def peak_budget(
    spark: SparkSession,
    data_dir: str,
    lowest: float = 500,
    highest: float = 10_000,
    steps: int = 20,
) -> DataFrame:
    """Find the smallest budget that maximises profit per study group and method.

    Searches `steps` evenly spaced budgets from `lowest` to `highest`. `at_edge` flags a peak at
    the upper bound, beyond which profit may keep increasing.
    """
    budgets = [
        lowest + (highest - lowest) * step / max(steps - 1, 1) for step in range(steps)
    ]
    sweep_df = whatif.budget_sweep(
        _load_candidates(spark, data_dir), budgets, by=["study_group"]
    )
    peaks_df = sweep_df.where("is_peak").withColumn(
        "at_edge", col("budget") == budgets[-1]
    )
    return peaks_df.select(
        "study_group", "method", "budget", "customers", "net_value", "at_edge"
    )


def scenario_analysis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: float = DEFAULT_BUDGET,
) -> DataFrame:
    """Rerun campaign selection under different uplift, cost and audience scenarios."""
    scenarios_df = whatif.scenario_analysis(
        _load_candidates(spark, data_dir), [budget]
    ).drop("budget")
    with publish(spark, output) as output_dir:
        return (output_dir / "scenarios").write_csv(scenarios_df)


def method_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: float = DEFAULT_BUDGET,
) -> DataFrame:
    """Compare greedy and optimal targeting; the CSV also includes runtime in seconds and status."""
    comparison_df = whatif.method_comparison(
        _load_candidates(spark, data_dir), [budget]
    )
    with publish(spark, output) as output_dir:
        written_df = (output_dir / "method_comparison").write_csv(comparison_df)
    return written_df.select(
        "method",
        "customers",
        "total_cost",
        "gross_value",
        "net_value",
        "roi_ratio",
        "value_per_dollar",
        "cost_per_customer",
        "is_optimal",
    )


def campaign_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: float = DEFAULT_BUDGET,
) -> DataFrame:
    """Return a single-row executive summary and write it as JSON and Markdown."""
    candidates_df = _load_candidates(spark, data_dir)
    selected_df = selection.select(
        candidates_df, [budget], ["fair", "optimal"]
    ).members()
    summary_df = reporting.summarise_campaign(candidates_df, selected_df, [budget])
    summary_rows = [summary_df.first().asDict()]
    with publish(spark, output) as output_dir:
        deliveries.write_report(output_dir, summary_rows, "dr_learner", CampaignRules())
    return create_local_dataframe(spark, summary_rows, summary_df.schema).select(
        "candidates",
        "pool_value",
        "budget_oversized",
        "suggested_budget",
        "greedy_customers",
        "greedy_net",
        "optimal_customers",
        "optimal_net",
        "net_diff",
        "budget_used_pct",
        "min_clv",
        "max_clv",
        "min_value",
        "max_value",
    )


def segment_deep_dive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: float = DEFAULT_BUDGET,
) -> DataFrame:
    """Summarise the optimal selection's customers, cost and return by value segment."""
    segments_df = reporting.summarise_segments(
        _run_selection(spark, data_dir, budget).members()
    )
    with publish(spark, output) as output_dir:
        return (
            (output_dir / "segments")
            .write_json(segments_df)
            .drop("budget", "avg_bang_per_buck")
        )


def crm_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: float = DEFAULT_BUDGET,
) -> DataFrame:
    """Export the optimal selection as a prioritised target list and return the rows read back."""
    selections = _run_selection(spark, data_dir, budget)
    targets_df = reporting.build_target_list(
        selections.members(), largest=selections.largest
    )
    with publish(spark, output) as output_dir:
        return deliveries.write_crm_export(output_dir, targets_df, "dr_learner").drop(
            "budget"
        )


def spend_gain_curve(
    spark: SparkSession, data_dir: str, budget: float = DEFAULT_BUDGET
) -> DataFrame:
    """Compute cumulative value share by spend share, flagging the optimal campaign's cutoff."""
    candidates_df = _load_candidates(spark, data_dir)
    totals = selection.select(candidates_df, [budget]).totals().first()
    return reporting.compute_spend_gain_curve(
        candidates_df, totals.total_cost if totals else 0.0
    )


def _load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = TableCatalog(spark, data_dir)
    return inputs.with_scores(catalog.distinct("subscribers"), catalog).drop("tau_se")


def population_gain_curve(
    spark: SparkSession, data_dir: str, budget: float = DEFAULT_BUDGET
) -> DataFrame:
    """Compute the gain curve over all subscribers at a flat cost, with a random baseline."""
    return reporting.compute_population_gain_curve(
        _load_population(spark, data_dir), budget
    )


def strategy_matrix(
    spark: SparkSession, data_dir: str, budget: float | None = None
) -> DataFrame:
    """Sample customers for a CLV vs. uplift plot and report the share with negative uplift.

    If `budget` is given, its optimal selection is added as the `selected` stratum.
    """
    selected_df = _run_selection(spark, data_dir, budget).members() if budget else None
    return reporting.sample_strategy_groups(
        materialise(_load_population(spark, data_dir)), selected_df
    ).select(
        "customer_id", "stratum", col("tau_hat").alias("tau"), "clv", "sleeping_dog_pct"
    )


def campaign_kpis(
    spark: SparkSession, data_dir: str, budget: float = DEFAULT_BUDGET
) -> DataFrame:
    """Compute the optimal campaign's KPIs, verdict and recommendation."""
    return reporting.compute_kpis(_run_selection(spark, data_dir, budget).members())


def roi_bridge(
    spark: SparkSession, data_dir: str, budget: float = DEFAULT_BUDGET
) -> DataFrame:
    """Build the optimal campaign's spend-to-profit waterfall per study group."""
    selections = _run_selection(spark, data_dir, budget, by=["study_group"])
    return reporting.build_profit_bridge(selections.members(), ["study_group"])


def fixed_selection_whatif(
    spark: SparkSession, data_dir: str, budget: float = DEFAULT_BUDGET
) -> DataFrame:
    """Stress-test the fixed optimal selection's profit by varying value and a flat offer cost."""
    return whatif.stress_test(_run_selection(spark, data_dir, budget).members())


def uplift_decile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile candidates by predicted uplift decile to show how CLV varies with uplift."""
    return reporting.compute_decile_profile(_load_candidates(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the deciles of uplift, CLV and their product per study group, without a full sort."""
    measures = {"tau": "tau_hat", "clv": "clv", "value": col("tau_hat") * col("clv")}
    scored_df = inputs.load_scored_customers(TableCatalog(spark, data_dir))
    unpivoted_df = materialise(
        scored_df.select("study_group", "tau_hat", "clv")
    ).select("study_group", stack_variants("measure", "value", measures))
    return compute_decile_cut_points(unpivoted_df, "value", ["study_group", "measure"])
