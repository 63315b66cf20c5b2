"""Tests comparing budget-constrained selection with brute-force search."""

import math
import random

import numpy as np
import pytest

from holdfast.operators import candidates, lots, quotas, reporting, selection
from holdfast.operators.candidates import CampaignRules, Segment
from tests import brute_force
from tests.compare import collect_by_key, collect_rows

BUDGETS = (0.5, 5, 9, 13, 17.9, 18, 23, 27, 31, 40, 47, 1e300)
SCORE_SCHEMA = "team int, customer_id string, tau_hat double, clv double"
HALF_DOLLAR_RULES = CampaignRules(
    segments=(Segment("low", 300, 2.5), Segment("high", math.inf, 9))
)


def make_audiences(spark, rules=CampaignRules(), teams: int = 25, size: int = 9):
    """Generate small audiences from a few exactly representable values so that ties are common."""
    rng = random.Random(teams)
    clv_values = (-8.0, 128.0, 160.0, 256.0, 320.0, 416.0)
    rows = [
        (team, f"C{number}", rng.choice((1, 2, 3, 4)) / 32, rng.choice(clv_values))
        for team in range(teams)
        for number in rng.sample(range(100, 999), rng.randint(1, size))
    ]
    return candidates.add_offer_pricing(
        spark.createDataFrame(rows, SCORE_SCHEMA).checkpoint(), rules
    )


def ids(rows) -> list[str]:
    return sorted(row["customer_id"] for row in rows)


def assert_methods_match_brute_force(
    spark, rules: CampaignRules, cheapest_first: bool
) -> None:
    candidates_df = make_audiences(spark, rules)
    minimum = rules.min_per_segment
    result = selection.select(
        candidates_df, BUDGETS, selection.METHODS, ["team"], rules, cheapest_first
    )
    result = result.pinned()
    candidate_rows = collect_rows(candidates_df)
    members = collect_rows(result.members())
    totals = collect_by_key(result.totals(), "team", "method", "budget")

    assert len(totals) > 20 * len(BUDGETS) * len(selection.METHODS)
    for key, total in totals.items():
        (team, method, budget), status = key, "complete"
        audience = [row for row in candidate_rows if row["team"] == team]
        expected = brute_force.greedy_selection(
            audience, budget, minimum * (method != "greedy")
        )
        if method == "optimal":
            optimal = brute_force.optimal_selection(
                audience, budget, minimum, cheapest_first
            )
            expected, status = (
                (expected, "fallback") if optimal is None else (optimal, status)
            )
        actual = [
            row for row in members if (row["team"], row["method"], row["budget"]) == key
        ]
        assert (ids(actual), total["status"]) == (ids(expected), status), key
        assert total["customers"] == len(expected)
        assert total["total_cost"] == sum(row["treatment_cost"] for row in expected)
        assert total["gross_value"] == sum(row["incremental_value"] for row in expected)


def test_methods_match_brute_force_with_default_rules(spark, any_size):
    assert_methods_match_brute_force(spark, CampaignRules(), cheapest_first=False)


@pytest.mark.parametrize(
    "rules",
    [
        CampaignRules(min_per_segment=0),
        CampaignRules(min_per_segment=2, rank_at_flat_cost=True),
        HALF_DOLLAR_RULES,
    ],
    ids=["no_minimum", "two_each_by_value", "other_segments"],
)
def test_methods_match_brute_force_with_custom_rules(spark, rules):
    assert_methods_match_brute_force(spark, rules, cheapest_first=True)


def make_rules_with_costs(
    new_cost: float, mid_cost: float, long_cost: float, **overrides
) -> CampaignRules:
    segments = (
        Segment("new", 200, new_cost),
        Segment("mid", 400, mid_cost),
        Segment("long", math.inf, long_cost),
    )
    return CampaignRules(segments, **overrides)


@pytest.mark.parametrize(
    "prices", [(1000, 800, 500), (999, 750, 500), (25001, 750, 499)]
)
@pytest.mark.parametrize(
    "ways", [quotas.MAX_LISTED_WAYS, 0], ids=["listed", "searched"]
)
def test_large_audience_optimum_matches_knapsack_dp(spark, monkeypatch, prices, ways):
    monkeypatch.setattr(quotas, "MAX_LISTED_WAYS", ways)
    rng = np.random.default_rng(3)
    clv = rng.choice([150.0, 300.0, 500.0], 900)
    cost_cents = np.select([clv < 200, clv < 400], prices[:2], prices[2])
    cost = cost_cents / 100
    # With nearly equal returns per dollar, using the remaining budget matters as much as ranking.
    value = cost * rng.uniform(2, 2.002, len(clv))
    rows = [
        (0, f"C{n}", float(value[n] / clv[n]), float(clv[n])) for n in range(len(clv))
    ]
    dp = np.zeros(400_000)
    for price, net_value in zip(cost_cents, value - cost, strict=True):
        dp[price:] = np.maximum(dp[price:], dp[:-price] + net_value)

    rules = make_rules_with_costs(*(price / 100 for price in prices), min_per_segment=0)
    budgets = [*range(1, 30), 19.98, 19.99, *range(3900, 3940, 1 if ways else 10)]
    candidates_df = candidates.add_offer_pricing(
        spark.createDataFrame(rows, SCORE_SCHEMA), rules
    )
    totals_df = reporting.with_roi_metrics(
        selection.select(candidates_df, budgets, rules=rules).totals()
    )
    actual = {
        budget: row["net_value"]
        for budget, row in collect_by_key(totals_df, "budget").items()
    }
    assert actual == pytest.approx({b: dp[round(100 * b)] for b in budgets}, rel=1e-12)


def test_greedy_prefix_and_top_candidates_use_same_ordering(spark, any_size):
    candidates_df = make_audiences(spark, teams=1, size=400)
    candidate_rows = collect_rows(candidates_df)
    prefix_df = selection.select_greedy_prefix(candidates_df, [101]).orderBy("place")
    expected = brute_force.greedy_selection(candidate_rows, 101)
    assert [row["customer_id"] for row in collect_rows(prefix_df)] == [
        r["customer_id"] for r in expected
    ]
    assert ids(
        collect_rows(selection.select_top_candidates(candidates_df, len(expected)))
    ) == ids(expected)


def test_rejects_unknown_names_duplicate_budgets_and_invalid_rules(spark):
    candidates_df = make_audiences(spark, teams=1)
    with pytest.raises(ValueError, match="unknown method 'lucky'"):
        selection.select(candidates_df, [10], ["lucky"])
    with pytest.raises(ValueError, match="unknown scenario 'dream'"):
        candidates.compute_scenario_net_values(candidates_df, ["base_case", "dream"])
    with pytest.raises(ValueError, match="must differ"):
        selection.select_greedy_prefix(candidates_df, [10, 10.0])
    with pytest.raises(ValueError, match="open-ended"):
        CampaignRules(segments=(Segment("only", 100, 5),))


def make_equal_return_offers(spark, rules: CampaignRules, num_offers: int):
    """Generate offers worth twice their cost, so any number of swaps might improve budget usage."""
    segment_clvs = zip(rules.segments, (128.0, 256.0, 512.0), strict=True)
    segment_scores = [(2 * segment.cost / clv, clv) for segment, clv in segment_clvs]
    rows = [(0, f"C{n:05d}", *segment_scores[n % 3]) for n in range(num_offers)]
    return candidates.add_offer_pricing(
        spark.createDataFrame(rows, SCORE_SCHEMA), rules
    )


@pytest.mark.parametrize(
    ("reach", "offers", "budget"), [(2, 200, 602.03), (5_000, 30_000, 90_001.07)]
)
def test_search_expands_until_tied_offers_use_full_budget(
    spark, monkeypatch, reach, offers, budget
):
    monkeypatch.setattr(quotas, "FIRST_REACH", reach)
    rules = make_rules_with_costs(9.99, 7.5, 5)
    result = selection.select(
        make_equal_return_offers(spark, rules, offers), [budget], rules=rules
    )
    [total] = result.totals().collect()
    assert total.status == "complete" and total.total_cost == pytest.approx(
        budget, abs=1e-6
    )


def test_exceeding_state_limit_sets_unsolved_status(spark, monkeypatch):
    monkeypatch.setattr(quotas, "MAX_LISTED_WAYS", 0)
    monkeypatch.setattr(lots, "MAX_STATES", 2)
    rules = make_rules_with_costs(9.99, 7.5, 5)
    result = selection.select(
        make_equal_return_offers(spark, rules, 200), [20, 602.03], rules=rules
    )
    totals = collect_by_key(result.totals(), "budget")
    assert (totals[20]["status"], totals[602.03]["status"]) == ("fallback", "unsolved")
    assert 602.03 - 9.99 < totals[602.03]["total_cost"] <= 602.03


def test_target_list_is_paginated_by_segment(spark, any_size):
    result = selection.select(make_audiences(spark, teams=1, size=400), [10_000])
    targets_df = reporting.build_target_list(
        result.members(), largest=result.largest
    ).checkpoint()
    targets_pdf = targets_df.toPandas().sort_values(["priority_score", "customer_id"])
    returns = targets_pdf.incremental_value / targets_pdf.treatment_cost
    assert (
        targets_pdf.priority_score == returns.rank(method="dense", ascending=False)
    ).all()
    page = reporting.get_target_page(targets_df, "mid", 2).toPandas()
    assert list(page.customer_id) == list(
        targets_pdf.query("segment == 'mid'").customer_id[10:20]
    )


def test_non_positive_flat_cost_uses_default(spark):
    df = spark.createDataFrame(
        [(0, "a", 0.1, 100.0), (0, "b", None, 100.0)], SCORE_SCHEMA
    )
    assert [
        row.net_value_unit for row in candidates.price_at_flat_cost(df, 0).collect()
    ] == [5, -5]
