"""Compute how many customers to select from each segment under a shared budget.

Offers within a segment cost the same, so every method selects a segment's best customers first and
a selection reduces to a count per segment. Spark ranks the candidates and finds the break point
where the budget runs out; this module receives only a bounded number of rows around that point.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.operators import lots
from holdfast.operators.candidates import CampaignRules
from holdfast.operators.lots import TOLERANCE

QUOTA_SCHEMA = (
    "segment string, affordable long, quota long, quota_value double, status string"
)
# Statuses reported when the optimal method falls back to greedy selection, with their reasons.
FALLBACK_REASONS = {
    "fallback": "the budget cannot cover every segment's minimum",
    "unsolved": "the search for the optimum does not fit in memory",
}
# Status of a selection that must be retried with a larger search radius.
UNPROVEN = "unproven"

# Initial search radius, in rows per segment on each side of the break point.
FIRST_REACH = 5_000
_SEARCH_GROWTH_FACTOR = 8
# Maximum number of allocations to enumerate when breaking ties between equally profitable ones.
MAX_LISTED_WAYS = 10_000_000


class Tariff(NamedTuple):
    """Campaign rules expressed in integer cost units.

    Attributes:
        step: The cost unit in dollars, which is the GCD of all segment costs.
        units: The cost of one offer in each segment, in cost units.
        cheapest_first: Whether to break profit ties by cost before customer ID.
        widest: The current limit on rows searched on each side of the break point.
    """

    step: Fraction
    units: dict[str, int]
    minimum: int
    cheapest_first: bool
    widest: int

    @classmethod
    def of(cls, rules: CampaignRules, cheapest_first: bool = False) -> "Tariff":
        costs = {
            segment.name: Fraction(str(segment.cost)) for segment in rules.segments
        }
        step = Fraction(
            math.gcd(*(cost.numerator for cost in costs.values())),
            math.lcm(*(cost.denominator for cost in costs.values())),
        )
        units = {name: int(cost / step) for name, cost in costs.items()}
        return cls(step, units, rules.min_per_segment, cheapest_first, FIRST_REACH)

    @property
    def dearest(self) -> int:
        return max(self.units.values())

    @property
    def reach(self) -> int:
        """Radius of the exact search around the greedy count."""
        return min(self.proven_reach, self.widest + self.minimum)

    @property
    def reach_is_proven(self) -> bool:
        return self.reach == self.proven_reach

    def widened(self) -> "Tariff":
        return self._replace(widest=self.widest * _SEARCH_GROWTH_FACTOR)

    @property
    def proven_reach(self) -> int:
        """Upper bound on the distance between the greedy and optimal counts in any segment.

        With integer costs of at most w, any set of more than 2w swapped rows contains added and
        dropped rows of equal total cost, which can be swapped back without loss (Polak et al.,
        "Knapsack and Subset Sum with Small Items", 2021). Segment minimums shift the greedy cutoff
        by at most the number of rows that their cost displaces.
        """
        costs = self.units.values()
        return (
            2 * max(costs) + (self.minimum * sum(costs) + max(costs)) // min(costs) + 1
        )


class Margin(NamedTuple):
    """Consecutive rows of one segment's ranking around the break point.

    Attributes:
        cost: The cost of one offer, in integer cost units.
        affordable: The segment's row count in the longest affordable prefix of all candidates.
        skipped: The number of rows in the segment ranked ahead of this margin.
        worth: The segment's cumulative value before the first row, then through each row.
    """

    cost: int
    affordable: int
    skipped: int
    net_values: np.ndarray
    returns: np.ndarray
    customer_ids: np.ndarray
    worth: np.ndarray

    @classmethod
    def of(cls, rows: dict[str, np.ndarray], tariff: Tariff) -> "Margin":
        cost = tariff.units[rows["segment"][0]]
        values = rows["incremental_value"]
        return cls(
            cost=cost,
            affordable=int(rows["affordable"][0]),
            skipped=int(rows["segment_place"][0]) - 1,
            net_values=values - float(cost * tariff.step),
            returns=rows["bang_per_buck"],
            customer_ids=rows["customer_id"],
            worth=np.append(
                rows["segment_value"][0] - values[0], rows["segment_value"]
            ),
        )

    def wanted(self, minimum: int) -> int:
        """Return the segment minimum, capped at the number of available rows."""
        return min(minimum, self.skipped + len(self.net_values))

    def forced(self, minimum: int) -> int:
        """Return how many rows of this margin must be selected to meet the minimum."""
        return max(self.wanted(minimum) - self.skipped, 0)

    def in_greedy_order(self, start: int, stop: int | None) -> list[tuple[float, str]]:
        """Return greedy sort keys for rows `start:stop`, comparable across segments."""
        return list(
            zip(-self.returns[start:stop], self.customer_ids[start:stop], strict=True)
        )


def solve_quotas(table: pa.Table, keys: Sequence[str], tariff: Tariff) -> pa.Table:
    """Return the `keys` and `QUOTA_SCHEMA` columns per segment from one selection's margin rows."""
    table = table.sort_by([("segment", "ascending"), ("segment_place", "ascending")])
    columns = {name: table[name].to_numpy() for name in table.column_names}
    _, offsets, sizes = np.unique(
        columns["segment"], return_index=True, return_counts=True
    )
    margins = [
        Margin.of(
            {name: column[offset : offset + size] for name, column in columns.items()},
            tariff,
        )
        for offset, size in zip(offsets, sizes, strict=True)
    ]
    status, counts = _apply_method(
        columns["method"][0], margins, int(columns["funds"][0]), tariff
    )
    quota_values = [
        m.worth[count - m.skipped] for m, count in zip(margins, counts, strict=True)
    ]
    return (
        table.select([*keys, "segment", "affordable"])
        .take(offsets)
        .append_column("quota", pa.array(counts, pa.int64()))
        .append_column("quota_value", pa.array(quota_values, pa.float64()))
        .append_column("status", pa.array([status] * len(counts), pa.string()))
    )


def _apply_method(
    method: str, margins: list[Margin], budget: int, tariff: Tariff
) -> tuple[str, list[int]]:
    greedy_counts = [margin.affordable for margin in margins]
    minimum = tariff.minimum
    if method == "greedy":
        return "complete", greedy_counts
    if method == "fair":
        return "complete", topped_up(margins, greedy_counts, budget, minimum)
    status = "fallback"
    if sum(margin.cost * margin.wanted(minimum) for margin in margins) <= budget:
        try:
            counts, is_proven = compute_optimal_counts(margins, budget, tariff)
        except lots.SearchTooLarge:
            status = "unsolved"
        else:
            return "complete" if is_proven else UNPROVEN, counts
    if not any(margin.skipped for margin in margins):
        greedy_counts = compute_greedy_counts(margins, budget)
    return status, topped_up(margins, greedy_counts, budget, minimum)


def topped_up(
    margins: list[Margin], counts: list[int], budget: int, minimum: int
) -> list[int]:
    """Allocate the remaining budget to segments below the minimum.

    Segments are filled in order of their top-ranked row. Existing counts are never reduced.
    """
    counts = list(counts)
    remaining = budget - sum(
        margin.cost * count for margin, count in zip(margins, counts, strict=True)
    )
    below_minimum = [index for index, count in enumerate(counts) if count < minimum]
    for index in sorted(
        below_minimum, key=lambda index: margins[index].in_greedy_order(0, 1)
    ):
        margin = margins[index]
        extra = min(margin.wanted(minimum) - counts[index], remaining // margin.cost)
        counts[index] += extra
        remaining -= extra * margin.cost
    return counts


def compute_greedy_counts(margins: list[Margin], budget: int) -> list[int]:
    """Return the per-segment counts of the longest affordable prefix.

    The budget must be small enough that every margin starts at its segment's first row.
    """
    counts = [0] * len(margins)
    rows = [
        (key, i)
        for i, margin in enumerate(margins)
        for key in margin.in_greedy_order(0, None)
    ]
    for _, index in sorted(rows):
        budget -= margins[index].cost
        if budget < 0:
            break
        counts[index] += 1
    return counts


def compute_optimal_counts(
    margins: list[Margin], budget: int, tariff: Tariff
) -> tuple[list[int], bool]:
    """Return the counts that maximise net value, and whether they are proven globally optimal.

    The counts are proven optimal if no row outside the margins could improve them.

    The net value per unit cost of the first unaffordable row acts as a shadow price shared by all
    segments. It gives an upper bound on every selection and, for each segment count, a regret: the
    minimum shortfall from that bound. The regret threshold is raised until no excluded count can
    improve the result.

    Ties are broken by smallest customer ID or, with `cheapest_first`, by cost and then ID.
    If there are too many ties to enumerate, the first optimum found is returned.
    """
    capacity = budget - sum(margin.cost * margin.skipped for margin in margins)
    rate = max(
        m.net_values[m.affordable - m.skipped :].max(initial=0) / m.cost
        for m in margins
    )
    gains = [
        np.concatenate([[0.0], np.cumsum(margin.net_values)]) for margin in margins
    ]
    surpluses = []
    for margin, segment_gains in zip(margins, gains, strict=True):
        surpluses.append(
            segment_gains - rate * margin.cost * np.arange(len(segment_gains))
        )
        surpluses[-1][: margin.forced(tariff.minimum)] = -np.inf
    regrets = [surplus.max() - surplus for surplus in surpluses]
    upper_bound = sum(surplus.max() for surplus in surpluses) + rate * capacity

    finite_regrets = np.concatenate([regret[np.isfinite(regret)] for regret in regrets])
    max_regret = rate
    while True:
        candidate_counts = [
            np.flatnonzero(regret <= max_regret + 2 * TOLERANCE) for regret in regrets
        ]
        allocations = _enumerate_best_allocations(
            margins, gains, candidate_counts, capacity
        )
        if allocations is None:
            allocations, max_regret = (
                _find_best_allocation(margins, capacity, rate, tariff.minimum),
                np.inf,
            )
        net = sum(
            segment_gains[counts]
            for segment_gains, counts in zip(gains, allocations.T, strict=True)
        )
        gap = upper_bound - net.max(initial=-np.inf)
        if not (
            (finite_regrets > max_regret) & (finite_regrets <= gap + TOLERANCE)
        ).any():
            break
        max_regret = min(gap + TOLERANCE, 8 * max_regret + TOLERANCE)
    if len(net) == 0:
        return [margin.affordable for margin in margins], False

    boundary_regrets = [
        regret[boundary]
        for margin, regret in zip(margins, regrets, strict=True)
        for boundary, is_truncated in (
            (0, margin.skipped > 0),
            (
                -1,
                margin.skipped + len(margin.net_values)
                == margin.affordable + tariff.reach,
            ),
        )
        if is_truncated and not tariff.reach_is_proven
    ]

    def tie_break_key(allocation: np.ndarray) -> tuple[int, list[str]]:
        selected_ids = (
            m.customer_ids[:count] for m, count in zip(margins, allocation, strict=True)
        )
        spend = allocation @ [margin.cost for margin in margins]
        return spend if tariff.cheapest_first else 0, sorted(
            np.concatenate(list(selected_ids))
        )

    best_allocation = min(allocations[net >= net.max() - TOLERANCE], key=tie_break_key)
    counts = [
        m.skipped + int(count)
        for m, count in zip(margins, best_allocation, strict=True)
    ]
    return counts, min(boundary_regrets, default=np.inf) >= gap - TOLERANCE


def _enumerate_best_allocations(
    margins: list[Margin],
    gains: list[np.ndarray],
    candidate_counts: list[np.ndarray],
    capacity: int,
) -> np.ndarray | None:
    """Return all best allocations per total spend, one per row, or None if there are too many."""
    allocations = np.zeros((1, 0), int)
    spend = np.zeros(1, int)
    net = np.zeros(1)
    for margin, segment_gains, counts in zip(
        margins, gains, candidate_counts, strict=True
    ):
        if margin is margins[-1]:
            # Every row adds value, so use the largest affordable count for the last segment.
            count_idx = (
                np.searchsorted(counts, (capacity - spend) // margin.cost, "right") - 1
            )
            parent_idx = np.flatnonzero(count_idx >= 0)
            count_idx = count_idx[count_idx >= 0]
        elif len(spend) * len(counts) > MAX_LISTED_WAYS:
            return None
        else:
            parent_idx, count_idx = np.nonzero(
                spend[:, None] + margin.cost * counts <= capacity
            )
        count = counts[count_idx]
        spend = spend[parent_idx] + margin.cost * count
        net = net[parent_idx] + segment_gains[count]
        unique_spends, spend_idx = np.unique(spend, return_inverse=True)
        best_net = np.full(len(unique_spends), -np.inf)
        np.maximum.at(best_net, spend_idx, net)
        keep = net >= np.maximum.accumulate(best_net)[spend_idx] - TOLERANCE
        allocations = np.column_stack([allocations[parent_idx[keep]], count[keep]])
        spend = spend[keep]
        net = net[keep]
    return allocations


def _find_best_allocation(
    margins: list[Margin], capacity: int, rate: float, minimum: int
) -> np.ndarray:
    """Find one optimal allocation over all counts, using a knapsack search that merges tied rows.

    The result has the same format as `_enumerate_best_allocations`, but ties are not enumerated.
    """
    initial_counts, lot_batches = [], []
    for segment, margin in enumerate(margins):
        required = margin.forced(minimum)
        initial_counts.append(max(margin.affordable - margin.skipped, required))
        for selected, rows in (
            (True, slice(required, initial_counts[-1])),
            (False, slice(initial_counts[-1], None)),
        ):
            net, offers = np.unique(margin.net_values[rows], return_counts=True)
            reduced_cost = np.abs(net - rate * margin.cost)
            lot_batches.append(
                np.broadcast_arrays(
                    segment, margin.cost, net, selected, offers, reduced_cost
                )
            )
    core = lots.Lots(*map(np.concatenate, zip(*lot_batches, strict=True)))
    core = lots.Lots(*(column[core.doubt.argsort(kind="stable")] for column in core))

    slack = capacity - sum(
        margin.cost * count
        for margin, count in zip(margins, initial_counts, strict=True)
    )
    start = lots.InitialSolution(
        slack, rate, spare=np.array(initial_counts), bonus=np.zeros(len(margins))
    )
    if (solution := lots.find_best_flips(core, start, minimums=0)) is None:
        return np.zeros((0, len(margins)), int)
    deltas = np.where(core.favoured, -solution[0], solution[0])
    return (
        initial_counts
        + np.bincount(core.segment, deltas, len(margins)).astype(int)[None]
    )
