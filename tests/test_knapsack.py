"""Tests for selection with per-customer costs, against brute force and dynamic programming."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc
from pytest import approx

from holdfast.operators import knapsack, lots
from holdfast.plans.campaign import list_price_select, priced_offer_select
from tests import brute_force
from tests.compare import collect_rows

OFFER_SCHEMA = "team int, customer_id string, segment string, treatment_cost double, incremental_value double"


def small_teams(spark):
    """Generate small groups of random offers.

    Segment `c` has high costs and low returns, so its minimum is often binding or infeasible.
    """
    rng, rows = random.Random(8), []
    for team in range(80):
        for i in range(rng.randint(1, 10)):
            segment = rng.choice("aabc")
            cents = rng.choice(
                [999, 750, rng.randint(100, 2600 if segment == "c" else 900)]
            )
            return_ratio = rng.choice(
                [2, rng.uniform(0.9, 1.3 if segment == "c" else 3)]
            )
            rows.append(
                (team, f"C{i}", segment, cents / 100, return_ratio * cents / 100)
            )
    return spark.createDataFrame(rows, OFFER_SCHEMA)


def group_offers_by_team(selection_df) -> list[list[dict]]:
    """Group offers by team, converting amounts to cents so that costs sum exactly."""
    teams = {}
    for row in collect_rows(selection_df):
        value = row["incremental_value"]
        cost = row["treatment_cost"]
        cents = {"treatment_cost": round(100 * cost), "incremental_value": 100 * value}
        teams.setdefault(row["team"], []).append(
            row | cents | {"bang_per_buck": value / cost}
        )
    return list(teams.values())


def total_net_value(rows) -> float:
    return sum(row["incremental_value"] - row["treatment_cost"] for row in rows)


@pytest.mark.parametrize(
    ("minimum", "core"), [(0, 1_000), (1, 1_000), (2, 1_000), (1, 3), (2, 1)]
)
def test_selection_is_optimal_or_falls_back_if_infeasible(
    spark, monkeypatch, caplog, minimum, core
):
    monkeypatch.setattr(knapsack, "FIRST_CORE", core)
    teams = group_offers_by_team(
        knapsack.select_priced_offers(small_teams(spark), 24.99, ["team"], minimum)
    )
    for offers in teams:
        selected = [row for row in offers if row["selected"]]
        optimal = brute_force.optimal_selection(offers, 2499, minimum)
        assert sum(row["treatment_cost"] for row in selected) <= 2499
        if offers[0]["status"] == "optimal":
            assert total_net_value(selected) == approx(total_net_value(optimal))
        else:
            assert optimal is None and "minimum" in offers[0]["fallback_reason"]
            expected = brute_force.greedy_selection(offers, 2499, minimum)
            assert sorted(map(str, selected)) == sorted(map(str, expected))
    statuses = {offers[0]["status"] for offers in teams}
    assert statuses == ({"optimal", "fallback"} if minimum else {"optimal"})
    assert ("falling back" in caplog.text) == bool(minimum)


def best_gain(
    segments, costs, net_values, budget_cents: int, min_counts: tuple[int, int]
) -> float:
    """Compute the optimal net value by dynamic programming.

    The state is the budget in cents and the count in each segment, capped at its minimum.
    """
    dp = np.full((min_counts[0] + 1, min_counts[1] + 1, budget_cents + 1), -np.inf)
    dp[0, 0] = 0
    for segment, cost, net_value in zip(segments, costs, net_values, strict=True):
        segment_view = dp.swapaxes(0, segment)
        with_offer = segment_view[..., :-cost] + net_value
        np.maximum(
            segment_view[1:, :, cost:], with_offer[:-1], out=segment_view[1:, :, cost:]
        )
        np.maximum(
            segment_view[-1, :, cost:], with_offer[-1], out=segment_view[-1, :, cost:]
        )
    return dp[-1, -1, -1]


def tied_teams() -> list[tuple]:
    """Generate offers at a few prices per team, with tied, nearly tied or very different returns."""
    rng, rows = random.Random(5), []
    for team in range(60):
        step = rng.choice([1, 1, 5])
        jitter = rng.choice([0, 0, 1e-5])
        for offer_type in range(rng.randint(2, 6)):
            segment = rng.choice("aab")
            cost = step * rng.randint(2, 60) / 100
            value = cost * rng.choice([2, 2, 2.01, 1.97, 1.1]) + rng.choice(
                [0, 0, 0.01]
            )
            for i in range(rng.choice([1, 3, 40, 150])):
                jittered_value = value + jitter * rng.random()
                rows.append((team, f"C{offer_type}-{i}", segment, cost, jittered_value))
    return rows


@pytest.mark.parametrize(
    ("minimum", "core", "states"),
    [(0, 1_000, 10**6), (1, 2, 10**6), (4, 5, 10**6), (3, 1_000, 1)],
)
def test_selection_is_optimal_with_ties_and_near_ties(
    spark, monkeypatch, minimum, core, states
):
    monkeypatch.setattr(lots, "FIRST_STATES", states)
    monkeypatch.setattr(knapsack, "FIRST_CORE", core)
    offers_df = spark.createDataFrame(tied_teams(), OFFER_SCHEMA)
    for offers in group_offers_by_team(
        knapsack.select_priced_offers(offers_df, 19.97, ["team"], minimum)
    ):
        selected = [row for row in offers if row["selected"]]
        segments, costs = (
            [row[name] for row in offers] for name in ("segment", "treatment_cost")
        )
        min_counts = tuple(min(minimum, segments.count(name)) for name in "ab")
        net_values = [total_net_value([row]) for row in offers]
        optimum = best_gain(
            map("ab".index, segments), costs, net_values, 1_997, min_counts
        )
        assert offers[0]["status"] == ("optimal" if optimum > -np.inf else "fallback")
        assert sum(row["treatment_cost"] for row in selected) <= 1_997
        if optimum > -np.inf:
            assert total_net_value(selected) == approx(optimum, abs=1e-6)
            selected_segments = [row["segment"] for row in selected]
            assert all(
                selected_segments.count(name) >= n
                for name, n in zip("ab", min_counts, strict=True)
            )


def make_two_price_offers(spark, num_offers: int, jitter: float = 0):
    """Generate offers where half cost 6.99 and are worth 20, and half cost 4.99 and are worth 14."""
    return spark.range(num_offers).selectExpr(
        "format_string('C%07d', id) AS customer_id",
        "'all' AS segment",
        "if(id % 2 = 0, 6.99D, 4.99D) AS treatment_cost",
        f"if(id % 2 = 0, 20D, 14D) - double({jitter}) * id AS incremental_value",
    )


@pytest.mark.parametrize(
    ("offers", "budget", "jitter"),
    [
        (3_000, 999, 0),
        (1_000_000, 999, 0),
        (1_000_000, 1_234_567.89, 0),
        (200_000, 300_000, 1e-9),
    ],
)
def test_tied_offers_are_solved_exactly_at_scale(spark, offers, budget, jitter):
    selected_df = knapsack.select_priced_offers(
        make_two_price_offers(spark, offers, jitter), budget
    ).where("selected")
    high_cost, low_cost = (
        selected_df.groupBy("treatment_cost", "status")
        .agg(count("*").alias("taken"), F.max("customer_id").alias("last"))
        .orderBy(desc("treatment_cost"))
        .collect()
    )

    def compute_net_value(n_high, n_low):
        return (
            13.01 * n_high + 9.01 * n_low - jitter * (n_high * (n_high - 1) + n_low**2)
        )

    budget_cents = round(100 * budget)
    n_high = np.arange(min(budget_cents // 699, offers // 2) + 1)
    optimum = compute_net_value(
        n_high, np.minimum((budget_cents - 699 * n_high) // 499, offers // 2)
    ).max()
    assert (
        high_cost.status == "optimal"
        and 699 * high_cost.taken + 499 * low_cost.taken <= budget_cents
    )
    assert compute_net_value(high_cost.taken, low_cost.taken) == approx(
        optimum, abs=1e-7
    )
    assert budget != 999 or optimum == approx(1_857.44)
    assert (high_cost.last, low_cost.last) == (
        f"C{2 * high_cost.taken - 2:07d}",
        f"C{2 * low_cost.taken - 1:07d}",
    )


def test_million_high_cost_offers_with_equal_returns_use_full_budget(spark):
    offers_df = spark.range(1_000_000).selectExpr(
        "string(id) AS customer_id",
        "string(id % 3) AS segment",
        "array(250.01D, 199.97D, 310.13D)[id % 3] AS treatment_cost",
        "2 * treatment_cost AS incremental_value",
    )
    selected_df = knapsack.select_priced_offers(offers_df, 90_000_000.07).where(
        "selected"
    )
    spend_df = selected_df.groupBy("status").agg(
        F.sum(F.round(100 * col("treatment_cost")))
    )
    assert spend_df.collect() == [("optimal", 9_000_000_007)]


def test_exceeding_state_limit_falls_back_and_reports_reason(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(lots, "MAX_STATES", 2)
    rows = collect_rows(
        knapsack.select_priced_offers(make_two_price_offers(spark, 400), 999).where(
            "selected"
        )
    )
    assert {(row["status"], row["treatment_cost"]) for row in rows} == {
        ("fallback", 6.99)
    }
    assert (
        len(rows) == 142
        and "memory" in rows[0]["fallback_reason"]
        and "memory" in caplog.text
    )


def select_with_segment_costs(spark, data_dir, output):
    costs = {"new": 9.99, "mid": 7.5, "long": 5}
    return priced_offer_select(spark, data_dir, output, 1234.56, costs)


def assert_globally_optimal(result, budget_cents: int) -> None:
    assert result.frame.customer_id.is_unique and set(result.frame.status) == {
        "optimal"
    }
    for _, offers in result.frame.groupby("study_group"):
        costs = (100 * offers.cost).round().astype(int)
        net_values = offers.incremental_value - offers.cost
        dp = np.zeros(min(budget_cents, costs.sum()) + 1)
        for cost, net_value in zip(costs, net_values, strict=True):
            np.maximum(dp[cost:], dp[:-cost] + net_value, out=dp[cost:])
        assert costs[offers.selected].sum() <= budget_cents
        assert set(offers.segment[offers.selected]) == set(offers.segment)
        assert net_values[offers.selected].sum() == approx(offers.campaign_net.iloc[0])
        # The DP ignores per-segment minimums, so it is only an upper bound when one is binding.
        is_binding = offers[offers.selected].segment.value_counts().min() == 1
        assert (
            -1e-6
            < dp[-1] - offers.campaign_net.iloc[0]
            < (np.inf if is_binding else 1e-6)
        )
    stored = result.sql(f"FROM '{result.stored}/selection/*.csv'")
    assert len(stored) == result.frame.selected.sum()
