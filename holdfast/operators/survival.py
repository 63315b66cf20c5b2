"""Survival curves from rows with a `duration` and an event indicator `churned`.

Rows are first counted per duration. Durations may be as granular as seconds or cents, so the curves
stay distributed: they are accumulated by `with_running_totals` and looked up with `as_of_join`.
"""

from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc, exp, expr, log1p, when

from holdfast.functions.numeric import flag, or_zero, safe_divide
from holdfast.operators.as_of import as_of_join
from holdfast.operators.ordering import rank_bin, with_running_totals
from holdfast.operators.reshaping import stack_variants
from holdfast.operators.skew import spread_join
from holdfast.operators.summaries import (
    create_local_dataframe,
    collect_if_small,
    collect_parameters,
)
from holdfast.sources.scratch import materialise_with_count

# Maximum number of event times for which a model stores aggregates or baseline hazard steps.
MAX_DURATIONS = 10_000


class StepFunction(NamedTuple):
    """A step function of time that starts at `values[0]` and is `values[i + 1]` from `times[i]`."""

    times: list[float]
    values: list[float]

    def at(self, time: float) -> float:
        return self.values[bisect_right(self.times, time)]


class _Steps(NamedTuple):
    """A DataFrame with one row per group and `duration`, along with its row count."""

    rows: DataFrame
    by: Sequence[str]
    size: int

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str]) -> "_Steps":
        materialised, row_count = materialise_with_count(df)
        return cls(materialised, by, row_count)

    def summed(self, order_by: Column, **terms: Column) -> "_Steps":
        """Add the running sum of each term as a column named after the term."""
        ranked = with_running_totals(
            self.rows.withColumns(terms), [order_by], self.by, list(terms), self.size
        )
        running_sums = (col(f"running_{name}").alias(name) for name in terms)
        return self._replace(rows=ranked.select(*self.rows.columns, *running_sums))

    def product_limit(self, output_col: str, hazard: Column) -> DataFrame:
        """Add the product-limit estimate: the cumulative product of `1 - hazard` over duration."""
        terms = {"log_share": or_zero(log1p(-hazard)), "wiped_out": flag(hazard >= 1)}
        survival = when(col("wiped_out") == 0, exp("log_share")).otherwise(0.0)
        cumulative = self.summed(asc("duration"), **terms)
        return cumulative.rows.select(*self.rows.columns, survival.alias(output_col))


def _compute_life_table_steps(df: DataFrame, by: Sequence[str]) -> _Steps:
    has_churned = col("churned") == 1
    counts = df.groupBy(*by, "duration").agg(
        count_if(has_churned).alias("events"), count_if(~has_churned).alias("censored")
    )
    steps = _Steps.of(counts, by).summed(
        desc("duration"), at_risk=expr("events + censored")
    )
    return steps._replace(
        rows=steps.rows.select(*by, "duration", "at_risk", "events", "censored")
    )


def build_life_table(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the `at_risk`, `events` and `censored` counts per group and duration."""
    return _compute_life_table_steps(df, by).rows


def kaplan_meier(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the life table with the product-limit estimate of `survival`."""
    return _compute_life_table_steps(df, by).product_limit(
        "survival", safe_divide("events", "at_risk")
    )


def kaplan_meier_by_risk(
    df: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute Kaplan-Meier curves per quantile bin of `risk`; `decile` 0 has the lowest risk."""
    ranked = with_running_totals(
        df.select(*by, "customer_id", "risk", "duration", "churned"),
        ["risk", "customer_id"],
        by,
    )
    return kaplan_meier(
        ranked.withColumn("decile", rank_bin(num_bins)), [*by, "decile"]
    )


def collect_event_times(train: DataFrame) -> list[int]:
    """Collect the distinct durations with a churn event, in ascending order."""
    event_times = train.where(col("churned") == 1).select("duration").distinct()
    return sorted(
        row.duration
        for row in collect_parameters(event_times, "durations", MAX_DURATIONS)
    )


def compute_censoring_curve(life_table: DataFrame) -> DataFrame:
    """Estimate one study group's probability of remaining uncensored (`observed`) per `duration`.

    Events precede tied censorings.
    """
    censoring_hazard = safe_divide("censored", col("at_risk") - col("events"))
    curve = _Steps.of(life_table, ["study_group"]).product_limit(
        "observed", censoring_hazard
    )
    return curve.select("duration", "observed")


def compute_baseline_hazard(train: DataFrame) -> DataFrame:
    """Compute one study group's Breslow cumulative `baseline_hazard` (`risk` 1) per `duration`."""
    return _compute_breslow_hazard(train).select("duration", "baseline_hazard")


def _compute_breslow_hazard(train: DataFrame) -> DataFrame:
    by = ["study_group"]
    duration_totals = train.groupBy(*by, "duration").agg(
        count_if(col("churned") == 1).alias("events"), F.sum("risk").alias("risk")
    )
    steps = _Steps.of(duration_totals, by).summed(desc("duration"), at_risk=col("risk"))
    steps = steps.summed(
        asc("duration"), baseline_hazard=safe_divide("events", "at_risk")
    )
    return steps.rows


def collect_hazard_at_horizons(
    baseline: DataFrame, horizons: Sequence[float]
) -> StepFunction:
    """Collect `baseline_hazard` at the given horizons as a step function, constant between them."""
    rows = [{"duration": horizon} for horizon in horizons]
    horizons_df = create_local_dataframe(baseline.sparkSession, rows, "duration double")
    hazard_rows = sorted(
        as_of_join(horizons_df, baseline, "duration").fillna(0.0).collect()
    )
    return StepFunction(
        [time for time, _ in hazard_rows], [0.0, *(hazard for _, hazard in hazard_rows)]
    )


def collect_baseline_if_small(train: DataFrame) -> StepFunction | None:
    """Return the full `baseline_hazard` as a step function, or None above `MAX_DURATIONS` steps."""
    hazard_steps = (
        _compute_breslow_hazard(train)
        .where("events > 0")
        .select("duration", "baseline_hazard")
    )
    if (hazard_rows := collect_if_small(hazard_steps, MAX_DURATIONS)) is None:
        return None
    hazard_rows.sort()
    return StepFunction(
        [time for time, _ in hazard_rows], [0.0, *(hazard for _, hazard in hazard_rows)]
    )


def with_conditional_survival(
    customers: DataFrame, baseline: DataFrame, horizon: float
) -> DataFrame:
    """Add `outlook`: the probability of surviving `horizon` beyond `duration`, given `risk`.

    Each distinct duration is looked up once. `customers` is read several times.
    """
    duration = col("duration")
    hazard = or_zero("baseline_hazard")
    endpoints = stack_variants(
        "end",
        "time",
        {"now": duration.cast("double"), "then": duration + float(horizon)},
    )
    lookup_times = customers.select("duration").distinct().select("duration", endpoints)
    endpoint_hazards = as_of_join(
        lookup_times, baseline.withColumnRenamed("duration", "time"), "time"
    )
    hazard_deltas = endpoint_hazards.groupBy("duration").agg(
        (F.max(hazard) - F.min(hazard)).alias("to_come")
    )
    survival = when(col("to_come") > 0, exp(-col("to_come") * col("risk"))).otherwise(
        1.0
    )
    joined = spread_join(customers, hazard_deltas, ["duration"])
    return joined.select(*customers.columns, survival.alias("outlook"))
