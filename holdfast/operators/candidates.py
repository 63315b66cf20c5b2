"""Offer cost and expected return for each customer."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from holdfast.errors import InvalidDataError, validate_choices
from holdfast.functions.numeric import clip, is_finite, or_zero
from holdfast.operators.context import with_context
from holdfast.operators.distributions import with_percentiles
from holdfast.operators.reshaping import stack_variants
from holdfast.settings import FLAT_COST

# Quantile threshold for the top 20% of candidates by customer lifetime value (CLV).
TOP_VALUE_SHARE = Fraction(4, 5)
# Customer value multiplier per scenario. The best case applies only to the top 20%.
VALUE_FACTORS = {
    "base_case": 1.0,
    "optimistic": 1.2,
    "pessimistic": 0.8,
    "best_case": 1.5,
}


class Segment(NamedTuple):
    """A band of customers with a positive CLV of at most `up_to`, and its cost per offer."""

    name: str
    up_to: float
    cost: float


@dataclass(frozen=True)
class CampaignRules:
    """The business rules of a campaign.

    Attributes:
        segments: CLV bands in ascending order; the last is open-ended.
        flat_cost: The offer cost for customers without a segment.
        min_uplift: The minimum churn reduction worth acting on.
        min_per_segment: The minimum number of customers to select from each segment.
        confidence: The one-sided confidence level of the conservative uplift estimate.
        assumed_error: The default standard error, as a fraction of uplift, for scores without one.
        rank_at_flat_cost: Let greedy methods rank by value alone, ignoring segment costs.
    """

    segments: tuple[Segment, ...] = (
        Segment("new", 200.0, 10.0),
        Segment("mid", 400.0, 8.0),
        Segment("long", math.inf, 5.0),
    )
    flat_cost: float = FLAT_COST
    min_uplift: float = 0.005
    min_per_segment: int = 1
    confidence: float = 0.8
    assumed_error: float = 0.2
    rank_at_flat_cost: bool = False

    def __post_init__(self):
        upper_bounds = [segment.up_to for segment in self.segments]
        if upper_bounds != sorted(set(upper_bounds)) or upper_bounds[-1:] != [math.inf]:
            raise ValueError("segments must ascend, and the last must be open-ended")
        if min(self.flat_cost, self.min_uplift, *(s.cost for s in self.segments)) <= 0:
            raise ValueError("costs and the least uplift must be positive")
        if self.min_per_segment < 0 or not 0 < self.confidence < 1:
            raise ValueError(
                "min_per_segment must not be negative, nor confidence outside (0, 1)"
            )

    def to_document(self) -> dict:
        """Serialise to a JSON-compatible dict, with null as the last segment's upper bound."""
        *bounded, last = (segment._asdict() for segment in self.segments)
        return asdict(self) | {"segments": [*bounded, last | {"up_to": None}]}

    @classmethod
    def from_document(cls, document: Mapping) -> "CampaignRules":
        """Deserialise the output of `to_document`. Omitted rules keep their defaults."""
        rules = dict(document)
        if "segments" in rules:
            rules["segments"] = tuple(
                Segment(band["name"], band.get("up_to") or math.inf, band["cost"])
                for band in rules["segments"]
            )
        return cls(**rules)


def filter_by_min_uplift(
    scored: DataFrame, rules: CampaignRules = CampaignRules()
) -> DataFrame:
    """Keep customers whose unadjusted uplift is at least `min_uplift`."""
    return scored.where(col("tau_hat") >= rules.min_uplift)


def cap_uplift_by_base_churn(
    scored: DataFrame, rules: CampaignRules = CampaignRules()
) -> DataFrame:
    """Clip uplift between `min_uplift` and base churn, since churn cannot fall below zero."""
    return with_context(scored).withColumn(
        "tau_hat", clip("tau_hat", rules.min_uplift, col("base_churn"))
    )


def add_offer_pricing(
    scored: DataFrame, rules: CampaignRules = CampaignRules()
) -> DataFrame:
    """Add `segment`, `treatment_cost`, `incremental_value` and the value-to-cost ratio."""
    clv = col("clv")
    segment = when(clv <= 0, None)
    cost = when(clv <= 0, float(rules.flat_cost))
    for band in rules.segments:
        in_band = clv <= band.up_to
        segment = segment.when(in_band, band.name)
        cost = cost.when(in_band, float(band.cost))
    value = col("tau_hat") * clv
    return scored.withColumns(
        {
            "segment": segment,
            "treatment_cost": cost,
            "incremental_value": value,
            "bang_per_buck": value
            / (rules.flat_cost if rules.rank_at_flat_cost else cost),
        }
    )


def is_profitable() -> Column:
    """Return a predicate for priced offers whose incremental value is finite and exceeds cost."""
    return is_finite("incremental_value") & (
        col("incremental_value") > col("treatment_cost")
    )


def require_candidates(candidates: DataFrame) -> DataFrame:
    """Return `candidates` unchanged, or raise `InvalidDataError` if it is empty."""
    if candidates.isEmpty():
        raise InvalidDataError(
            "no subscriber has both a usable uplift score and a value score"
        )
    return candidates


def price_at_flat_cost(customers: DataFrame, cost: float = FLAT_COST) -> DataFrame:
    """Add each offer's incremental and net value at a flat cost. Missing scores count as 0.

    A non-positive cost, such as one from an empty form field, falls back to `FLAT_COST`.
    """
    cost = float(cost) if cost > 0 else FLAT_COST
    value = or_zero("clv") * or_zero("tau_hat")
    return customers.withColumns(
        {
            "treatment_cost": lit(cost),
            "incremental_value": value,
            "net_value_unit": value - cost,
        }
    )


def add_risk_adjusted_uplift(
    candidates: DataFrame, rules: CampaignRules = CampaignRules()
) -> DataFrame:
    """Add the lower confidence bound of uplift, floored at `min_uplift`, and its implied value."""
    tau = col("tau_hat")
    supplied_se = when(is_finite("tau_se") & (col("tau_se") >= 0), col("tau_se"))
    standard_error = coalesce(supplied_se, rules.assumed_error * tau)
    margin = NormalDist().inv_cdf(rules.confidence) * standard_error
    lower_bound = greatest(tau - margin, lit(rules.min_uplift))
    return candidates.withColumns(
        {
            "tau_se": standard_error,
            "se_assumed": supplied_se.isNull(),
            "tau_conservative": lower_bound,
            "conservative_value": lower_bound * col("clv"),
        }
    )


def compute_scenario_net_values(
    candidates: DataFrame, scenarios: Sequence[str] = tuple(VALUE_FACTORS)
) -> DataFrame:
    """Compute the net value of treating each candidate under each scenario."""
    validate_choices("scenario", scenarios, VALUE_FACTORS)
    factors = {name: lit(VALUE_FACTORS[name]) for name in scenarios}
    if "best_case" in factors:
        candidates = with_percentiles(candidates, "clv", {"top_value": TOP_VALUE_SHARE})
        factors["best_case"] = or_zero(
            when(col("clv") >= col("top_value"), factors["best_case"])
        )
    net = col("factor") * col("incremental_value") - col("treatment_cost")
    return candidates.select("*", stack_variants("scenario", "factor", factors)).select(
        "customer_id",
        "scenario",
        when(F.abs(net) < 1e-9, 0.0).otherwise(net).alias("net_value"),
    )
