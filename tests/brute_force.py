"""Brute-force reference implementations of the distributed algorithms."""

from itertools import combinations

import numpy as np
import pandas as pd


def count_concordance_pairs(
    df: pd.DataFrame, risk_col: str = "risk", weights=None
) -> tuple[int, int, int]:
    """Return the counts of comparable, concordant and tied pairs."""
    duration = df["duration"].to_numpy()
    churned = df["churned"].to_numpy() == 1
    risks = df[risk_col].to_numpy()
    weights = np.ones(len(df), int) if weights is None else np.asarray(weights)
    survives_longer = (duration > duration[:, None]) | (
        (duration == duration[:, None]) & ~churned
    )
    pairs = (churned[:, None] & survives_longer) * weights[:, None] * weights
    return (
        pairs.sum(),
        pairs[risks[:, None] > risks].sum(),
        pairs[risks[:, None] == risks].sum(),
    )


def harrells_c(df: pd.DataFrame, risk_col: str = "risk") -> float:
    pairs, concordant, tied = count_concordance_pairs(df, risk_col)
    return (concordant + tied / 2) / pairs


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    differences = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def kaplan_meier(df: pd.DataFrame, horizon: int) -> float:
    events = df[(df.churned == 1) & (df.duration <= horizon)].duration.value_counts()
    return np.prod(
        [1 - count / (df.duration >= time).sum() for time, count in events.items()]
    )


def efron_derivatives(x, duration, churned, beta) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and negative Hessian of the partial log-likelihood, event by event."""
    hazard = np.exp(x @ beta)
    gradient = x[churned].sum(axis=0)
    information = 0.0
    for time in np.unique(duration[churned]):
        tied = churned & (duration == time)
        for tie_index in range(tied.sum()):
            weights = hazard * ((duration >= time) - tied * tie_index / tied.sum())
            gradient = gradient - np.average(x, axis=0, weights=weights)
            information = information + np.cov(x.T, aweights=weights, ddof=0)
    return gradient, information


def log_rank(df: pd.DataFrame, in_group: pd.Series) -> float:
    excess_events = variance = 0.0
    for time in df.duration[df.churned == 1].unique():
        at_risk = df.duration >= time
        has_event = (df.duration == time) & (df.churned == 1)
        n = at_risk.sum()
        d = has_event.sum()
        group_fraction = in_group[at_risk].mean()
        excess_events += (has_event & in_group).sum() - group_fraction * d
        variance += group_fraction * (1 - group_fraction) * d * (n - d) / max(n - 1, 1)
    return excess_events**2 / variance


def greedy_selection(
    candidates: list[dict], budget: float, min_per_segment: int = 0
) -> list[dict]:
    """Select by return per dollar within budget, then fill segment minimums where affordable."""
    ranked = sorted(
        _filter_profitable(candidates),
        key=lambda c: (-c["bang_per_buck"], c["customer_id"]),
    )
    selected = []
    for candidate in ranked:
        if _total_cost([*selected, candidate]) > budget:
            break
        selected.append(candidate)
    for segment in dict.fromkeys(candidate["segment"] for candidate in ranked):
        for candidate in [c for c in ranked if c["segment"] == segment][
            :min_per_segment
        ]:
            if (
                candidate not in selected
                and _total_cost([*selected, candidate]) <= budget
            ):
                selected.append(candidate)
    return selected


def optimal_selection(
    candidates: list[dict],
    budget: float,
    min_per_segment: int,
    cheapest_first: bool = False,
) -> list[dict] | None:
    """Return the subset with the highest net value, or None if the constraints are infeasible."""
    pool = sorted(_filter_profitable(candidates), key=lambda c: c["customer_id"])
    segments = [candidate["segment"] for candidate in pool]

    def is_feasible(subset) -> bool:
        subset_segments = [candidate["segment"] for candidate in subset]
        meets_minimums = all(
            subset_segments.count(s) >= min(min_per_segment, segments.count(s))
            for s in set(segments)
        )
        return meets_minimums and _total_cost(subset) <= budget

    def sort_key(subset) -> tuple:
        net_value = round(
            sum(c["incremental_value"] for c in subset) - _total_cost(subset), 9
        )
        return (
            -net_value,
            _total_cost(subset) * cheapest_first,
            [c["customer_id"] for c in subset],
        )

    subsets = (s for size in range(len(pool) + 1) for s in combinations(pool, size))
    return min(filter(is_feasible, subsets), key=sort_key, default=None)


def _filter_profitable(candidates: list[dict]) -> list[dict]:
    return [c for c in candidates if c["incremental_value"] > c["treatment_cost"]]


def _total_cost(candidates) -> float:
    return sum(candidate["treatment_cost"] for candidate in candidates)
