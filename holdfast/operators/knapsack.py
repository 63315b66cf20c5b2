"""Exact knapsack solver for selecting the most profitable offers when costs vary per offer.

Spark computes the budget's shadow price (`rate`): the net value per cent at the point where greedy
selection exhausts the budget. An offer's reduced cost (`surplus`) is its net value minus its cost
times that rate. Selecting only offers with a positive reduced cost gives an upper bound on all
selections, and flipping an offer in or out loses at least its absolute reduced cost (`doubt`).

Spark groups tied offers into lots and sends a core of the lots with the smallest absolute reduced
costs to a single task. The best selection found there has a gap to the upper bound (`shortfall`),
and is optimal unless flipping an offer outside the core could lose less than that gap. In that case
the core is expanded. Its final size is bounded by the offer costs, regardless of the number of
customers, since only a limited number of offers at each cost can affect the solution.
"""

import logging
import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.numeric import or_zero
from holdfast.operators import lots
from holdfast.operators.candidates import is_profitable
from holdfast.operators.ordering import with_running_totals, prune_to_shortlist
from holdfast.operators.quotas import FALLBACK_REASONS
from holdfast.operators.selection import greedy_sort_order, validate_budgets
from holdfast.operators.summaries import join_summary
from holdfast.sources.scratch import materialise_with_count, materialise_with_metrics

log = logging.getLogger(__name__)

# Initial core size, in lots. Up to this limit, Spark applies top-k per task before the shuffle.
FIRST_CORE = 1_000
_CORE_GROWTH_FACTOR = 8
# Margin in dollars added to the optimality gap, so that rounding error cannot exclude a lot.
_TOLERANCE_MARGIN = 1e-6

_AUDIENCE = ["audience"]
_SEGMENT = ["audience", "segment"]


def select_priced_offers(
    offers: DataFrame, budget: float, by: Sequence[str] = (), min_per_segment: int = 1
) -> DataFrame:
    """Return profitable offers with `selected` and their audience's `status` and `fallback_reason`.

    Offers need `customer_id`, `segment`, `incremental_value` and a `treatment_cost` rounded to the
    cent. With status `optimal`, the selection maximises net value subject to the budget and the
    minimum for every segment present, breaking ties by smallest id. If that is infeasible, or the
    search exceeds `lots.MAX_STATES`, the status is `fallback`: the longest affordable prefix by
    return per dollar is selected, and segments below their minimum are then topped up with their
    best offers, in the same order, as the budget allows.
    """
    validate_budgets([budget])
    budget_cents = min(int(Fraction(str(budget)) * 100), 2**62)
    scored = _add_reduced_costs(offers, budget_cents, by, min_per_segment)
    solutions, fallback_reasons, max_lot_size = _solve_audiences(
        scored, budget_cents, min_per_segment
    )

    with_status = join_summary(
        scored, solutions.select("audience", "fallback_reason"), _AUDIENCE
    )
    is_optimal = isnull("fallback_reason")
    flips = _get_flipped_offers(scored, solutions, max_lot_size)
    if fallback_reasons:
        log.warning(
            "falling back to greedy where %s", ", and where ".join(fallback_reasons)
        )
        flips = flips.union(
            _select_top_up_offers(with_status.where(~is_optimal), min_per_segment)
        )
    flagged = join_summary(
        with_status, flips.withColumn("excepted", lit(True)), flips.columns
    )
    initially_selected = when(is_optimal, col("lot.favoured")).otherwise(
        col("in_prefix")
    )
    return flagged.select(
        *offers.columns,
        (initially_selected != isnotnull("excepted")).alias("selected"),
        when(is_optimal, "optimal").otherwise("fallback").alias("status"),
        "fallback_reason",
    )


def with_campaign_net(selection: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `campaign_net`, the total net value of the `selected` offers in each audience."""
    net = when(col("selected"), col("incremental_value") - col("treatment_cost"))
    totals = selection.groupBy(*by).agg(or_zero(F.sum(net)).alias("campaign_net"))
    return join_summary(selection, totals, by)


def _add_reduced_costs(
    offers: DataFrame, budget_cents: int, by: Sequence[str], min_per_segment: int
) -> DataFrame:
    """Keep profitable offers; add `lot`, absolute reduced cost `doubt` and shadow price `rate`."""
    value = col("incremental_value")
    cost = col("treatment_cost")
    cents = least(F.round(cost * 100).try_cast("long"), lit(budget_cents + 1))
    derived_columns = {
        "audience": struct(*by) if by else lit(0),
        "cents": greatest(cents, lit(1)),
        "net": value - cost,
        "bang_per_buck": value / cost,
    }
    priced, size = materialise_with_count(
        offers.where(is_profitable() & (cost > 0)).withColumns(derived_columns)
    )

    def is_before(cutoff_column: str) -> Column:
        return coalesce(_greedy_sort_key() < col(cutoff_column), lit(True))

    scored = join_summary(
        priced, _find_greedy_cutoffs(priced, budget_cents, size), _AUDIENCE
    )
    scored = scored.fillna({"rate": 0.0, "left_over": 0}).withColumns(
        {
            "surplus": col("net") - col("rate") * col("cents"),
            "affordable": col("cents") <= budget_cents,
            "in_prefix": is_before("stop"),
        }
    )

    # If a segment would miss its minimum at the shadow price, add a bonus to all its offers.
    top_offers = _first(
        scored.where("affordable"),
        _SEGMENT,
        [desc("surplus"), "customer_id"],
        min_per_segment,
    )
    bonuses = top_offers.groupBy(_SEGMENT).agg(
        greatest(-F.min("surplus"), lit(0)).alias("bonus")
    )
    scored = join_summary(scored, bonuses.dropna(subset="segment"), _SEGMENT).fillna(
        {"bonus": 0.0}
    )
    reduced_cost = col("surplus") + col("bonus")
    initially_selected = col("affordable") & (
        is_before("fitting_stop") | (reduced_cost > lots.TOLERANCE)
    )
    lot = struct("segment", "cents", "net", initially_selected.alias("favoured"))
    return scored.withColumns({"lot": lot, "doubt": F.abs(reduced_cost)})


def _find_greedy_cutoffs(priced: DataFrame, budget_cents: int, size: int) -> DataFrame:
    """Find each audience's greedy cutoff `stop`, `left_over` budget and shadow price `rate`.

    An offer that costs more than the whole budget ends the greedy prefix but does not affect the
    shadow price, which is taken at `fitting_stop`, the cutoff among affordable offers.
    """
    affordable_cost = when(col("cents") <= budget_cents, col("cents")).otherwise(0)
    shortlist = prune_to_shortlist(
        priced, "bang_per_buck", affordable_cost, budget_cents, _AUDIENCE, size
    )
    candidates = shortlist.rows.withColumn("fitting", affordable_cost)
    ranked = with_running_totals(
        candidates,
        greedy_sort_order(),
        _AUDIENCE,
        ["cents", "fitting"],
        shortlist.largest_group,
    )

    def value_at_cutoff(cost_column: str, value: Column) -> Column:
        overspend = col(f"running_{cost_column}") - budget_cents
        return F.max(when((overspend > 0) & (overspend <= col(cost_column)), value))

    remaining_budget = budget_cents - col("running_cents") + col("cents")
    return ranked.groupBy("audience").agg(
        value_at_cutoff("cents", _greedy_sort_key()).alias("stop"),
        value_at_cutoff("cents", remaining_budget).alias("left_over"),
        value_at_cutoff("fitting", _greedy_sort_key()).alias("fitting_stop"),
        value_at_cutoff("fitting", col("net") / col("cents")).alias("rate"),
    )


def _greedy_sort_key() -> Column:
    return struct((-col("bang_per_buck")).alias("rank"), "customer_id")


def _first(
    rows: DataFrame, by: Sequence[str], order_by: Sequence, count: int
) -> DataFrame:
    if count > FIRST_CORE:
        return (
            with_running_totals(rows, order_by, by)
            .where(col("place") <= count)
            .select(rows.columns)
        )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number)
        .where(col("_place") <= count)
        .drop("_place")
    )


def _solve_audiences(
    scored: DataFrame, budget_cents: int, min_per_segment: int
) -> tuple[DataFrame, list[str], int]:
    """Solve each audience, expanding its core until it is proven optimal or falls back.

    Return each audience's flips (`departures`) or `fallback_reason`, the distinct fallback reasons,
    and the size of the largest lot with a flip.
    """
    selected = col("lot.favoured").cast("long")
    segments = scored.groupBy(_SEGMENT).agg(
        least(F.count("segment"), lit(min_per_segment)).alias("needed"),
        F.sum(selected).alias("taken"),
        F.sum(selected * col("cents")).alias("cents"),
        *(F.max(name).alias(name) for name in ("bonus", "rate")),
    )
    cheapest = _first(
        scored.dropna(subset="segment"),
        _SEGMENT,
        ["cents", "customer_id"],
        min_per_segment,
    )
    inputs = {"segment": segments, "cheapest": cheapest.select("audience", "cents")}
    all_lots = (
        scored.where("affordable")
        .groupBy("audience", "lot", "doubt")
        .agg(F.count("*").alias("offers"))
    )
    metric_aggs = {
        "open": count_if(isnotnull("shortfall")),
        "reasons": collect_set("fallback_reason"),
        "largest": or_zero(F.max(array_max("departures.offers"))),
    }

    candidate_lots = all_lots.withColumn("regret", col("doubt"))
    size = FIRST_CORE
    results = []
    fallback_reasons = set()
    max_lot_size = 0
    while True:
        core = _first(candidate_lots, _AUDIENCE, ["regret", "lot"], size)
        solutions, metrics = materialise_with_metrics(
            _search_cores(inputs | {"core": core}, budget_cents, size), **metric_aggs
        )
        results.append(solutions.where(isnull("shortfall")))
        fallback_reasons = fallback_reasons | set(metrics["reasons"])
        max_lot_size = max(max_lot_size, metrics["largest"])
        if not metrics["open"]:
            return (
                reduce(DataFrame.union, results),
                sorted(fallback_reasons),
                max_lot_size,
            )
        unproven = solutions.select(
            "audience", "shortfall", "slack", "minimums"
        ).dropna()
        inputs = {
            kind: df.join(unproven, _AUDIENCE, "left_semi")
            for kind, df in inputs.items()
        }
        candidate_lots = _filter_undecided_lots(all_lots, unproven, budget_cents)
        size = size * _CORE_GROWTH_FACTOR


def _filter_undecided_lots(
    all_lots: DataFrame, unproven: DataFrame, budget_cents: int
) -> DataFrame:
    """Return lots that could improve the solution, with the minimum loss (`regret`) of a flip.

    Flipping an offer in a lot first requires flipping all lots that have a smaller absolute reduced
    cost and the same segment, cost and initial selection state.
    """
    max_regret = col("shortfall") + _TOLERANCE_MARGIN
    candidates, size = materialise_with_count(
        join_summary(all_lots, unproven, _AUDIENCE).where(col("doubt") <= max_regret)
    )
    cost_bounds = F.max("lot.cents"), F.min("lot.cents")
    flip_bound = lots.reach(
        *cost_bounds, F.abs(F.max("slack")), F.max("minimums")
    ).alias("reach")
    candidates = join_summary(
        candidates, candidates.groupBy("audience").agg(flip_bound), _AUDIENCE
    ).withColumns(
        {"ladder": col("lot").dropFields("net"), "doubts": col("doubt") * col("offers")}
    )
    ranked = with_running_totals(
        candidates, ["doubt", "lot"], ["audience", "ladder"], ["offers", "doubts"], size
    )
    preceding_offers = col("running_offers") - col("offers")
    regret = col("running_doubts") - col("doubts") + col("doubt")
    max_flips = least("reach", budget_cents / col("lot.cents"))
    can_improve = (regret <= max_regret) & (preceding_offers < max_flips)
    return ranked.where(can_improve).select(*all_lots.columns, regret.alias("regret"))


def _search_cores(
    inputs: dict[str, DataFrame], budget_cents: int, size: int
) -> DataFrame:
    """Run `_solve_core` on each audience's rows from `inputs`. A full core has `size` lots."""
    combined, *other_dfs = (
        df.withColumn("kind", lit(kind)) for kind, df in inputs.items()
    )
    for other_df in other_dfs:
        combined = combined.unionByName(other_df, allowMissingColumns=True)
    kinds = list(inputs)
    dtypes = dict(combined.dtypes)
    schema = StructType.fromDDL(f"""
        audience {dtypes["audience"]}, fallback_reason string,
        departures array<struct<lot: {dtypes["lot"]}, offers: long, departing: long>>,
        shortfall double, slack long, minimums long""")
    arrow_schema = to_arrow_schema(schema)

    def solve_audience(table: pa.Table) -> pa.Table:
        rows_by_kind = {kind: [] for kind in kinds}
        for row in table.sort_by("segment").to_pylist():
            rows_by_kind[row["kind"]].append(row)
        solution = _solve_core(
            rows_by_kind["segment"],
            rows_by_kind["cheapest"],
            rows_by_kind["core"],
            budget_cents,
            size,
        )
        return pa.Table.from_pylist(
            [solution | {"audience": row["audience"]}], arrow_schema
        )

    return combined.groupBy("audience").applyInArrow(solve_audience, schema)


def _solve_core(
    segments: list[dict],
    cheapest: list[dict],
    core: list[dict],
    budget_cents: int,
    size: int,
) -> dict:
    """Solve the core problem for one audience.

    Return the optimal flips (`departures`), a `fallback_reason`, or the optimality gap
    (`shortfall`) if the best solution found is not yet proven optimal.
    """
    if sum(offer["cents"] for offer in cheapest) > budget_cents:
        return {"fallback_reason": FALLBACK_REASONS["fallback"]}
    segment_names = [segment["segment"] for segment in segments]
    required_counts, selected_counts, cents, bonus = (
        np.array([segment[name] for segment in segments])
        for name in ("needed", "taken", "cents", "bonus")
    )
    initial = lots.InitialSolution(
        budget_cents - int(cents.sum()),
        segments[0]["rate"],
        selected_counts - required_counts,
        bonus,
    )
    core = [
        row | row["lot"] | {"segment": segment_names.index(row["lot"]["segment"])}
        for row in core
    ]
    core.sort(
        key=lambda row: (row["doubt"], *(row[name] for name in lots.Lots._fields))
    )
    field_types = zip(
        lots.Lots._fields, (int, int, float, bool, int, float), strict=True
    )
    core_lots = lots.Lots(
        *(np.array([row[name] for row in core], dtype) for name, dtype in field_types)
    )
    try:
        counts, gain = lots.find_best_flips(
            core_lots, initial, int(required_counts.sum())
        ) or (None, -math.inf)
    except lots.SearchTooLarge:
        return {"fallback_reason": FALLBACK_REASONS["unsolved"]}

    optimality_gap = initial.ceiling - gain
    if (
        len(core) == size
        and max(row["regret"] for row in core) < optimality_gap - lots.TOLERANCE
    ):
        return {
            "shortfall": optimality_gap,
            "slack": initial.slack,
            "minimums": required_counts.sum(),
        }
    return {"departures": _compute_net_flips(core, counts.tolist())}


def _compute_net_flips(core: list[dict], counts: list[int]) -> list[tuple]:
    """Return (lot, offer count, flip count) tuples. Opposite flips of equal offers cancel out."""
    net_changes, flips = Counter(), []
    for row, count in zip(core, counts, strict=True):
        net_changes[row["segment"], row["cents"], row["net"]] += (
            -count if row["favoured"] else count
        )
    for row in core:
        change = net_changes[row["segment"], row["cents"], row["net"]]
        if change and (change < 0) == row["favoured"]:
            flips.append((row["lot"], row["offers"], abs(change)))
    return flips


def _get_flipped_offers(
    scored: DataFrame, solutions: DataFrame, max_lot_size: int
) -> DataFrame:
    """Return the `audience` and `customer_id` of each flipped offer.

    Within a lot, the smallest ids are added first and the largest ids are removed first.
    """
    flips = solutions.select("audience", inline("departures"))
    join_keys = ["audience", "lot"]
    offers = join_summary(
        scored.select(*join_keys, "customer_id"), flips, join_keys
    ).dropna(subset="departing")
    ranked = with_running_totals(
        offers, ["customer_id"], join_keys, largest_group=max_lot_size
    )
    reverse_rank = col("offers") - col("place") + 1
    flip_rank = when(col("lot.favoured"), reverse_rank).otherwise(col("place"))
    return ranked.where(flip_rank <= col("departing")).select("audience", "customer_id")


def _select_top_up_offers(scored: DataFrame, min_per_segment: int) -> DataFrame:
    """Spend the remaining budget on segments below their minimum.

    Return the `audience` and `customer_id` of each added offer.
    """

    def select_within_budget(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("bang_per_buck", "descending"), ("customer_id", "ascending")]
        )
        remaining_budget = table["left_over"][0].as_py()
        mask = []
        for cents in table["cents"].to_pylist():
            mask.append(cents <= remaining_budget)
            remaining_budget -= cents * mask[-1]
        return table.filter(mask).select(["audience", "customer_id"])

    top_offers = _first(
        scored.dropna(subset="segment"), _SEGMENT, greedy_sort_order(), min_per_segment
    )
    candidates = top_offers.where(~col("in_prefix")).select(
        "audience", "customer_id", "cents", "bang_per_buck", "left_over"
    )
    return candidates.groupBy("audience").applyInArrow(
        select_within_budget, candidates.schema[:2]
    )
