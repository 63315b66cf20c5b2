"""Shared input DataFrames used by multiple queries and jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from holdfast.functions.numeric import finite_or_null
from holdfast.models.features import Feature
from holdfast.models.hazards import HazardModel
from holdfast.models.preprocessor import Imputer, Preprocessor
from holdfast.operators import candidates, context, scores
from holdfast.operators.candidates import CampaignRules
from holdfast.operators.preparation import filter_study_groups, targets
from holdfast.operators.survival import (
    compute_baseline_hazard,
    collect_hazard_at_horizons,
)
from holdfast.settings import MAX_CURVE_MONTH, TRAIN
from holdfast.sources.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from holdfast.sources.scratch import materialise
from holdfast.sources.tables import TableCatalog

KEYS = ("customer_id", "study_group")
ATTRIBUTE_COLUMNS = (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)
OFFER_NUMERIC_COLUMNS = ("market_competition", *NUMERIC_COLUMNS)


class Cohort(NamedTuple):
    """Imputed customer rows and the preprocessor fitted on their training split."""

    rows: DataFrame
    preprocessor: Preprocessor

    @classmethod
    def of(
        cls, customers: DataFrame, numeric_columns: Sequence[str] = NUMERIC_COLUMNS
    ) -> "Cohort":
        """Fit a preprocessor on the training split and impute missing values.

        The input is materialised first because fitting scans it repeatedly.
        """
        customers = materialise(customers)
        preprocessor = Preprocessor.fit(
            filter_study_groups(customers, TRAIN), numeric_columns
        )
        return cls(preprocessor.fill(customers), preprocessor)

    @property
    def train(self) -> DataFrame:
        return filter_study_groups(self.rows, TRAIN)

    @property
    def features(self) -> list[Feature]:
        return self.preprocessor.complete_features


def load_train_subscribers(tables: TableCatalog, *columns: str | Column) -> DataFrame:
    """Load the given columns for deduplicated subscribers in the training split."""
    return tables.distinct("subscribers", *columns, where=col("study_group") == TRAIN)


def load_survival_cohort(tables: TableCatalog, train_only: bool = False) -> Cohort:
    """Load subscribers with `churned` and `duration`, optionally limited to the training split."""
    split_filter = col("study_group") == TRAIN if train_only else None
    columns = ("study_group", *targets(), *ATTRIBUTE_COLUMNS)
    return Cohort.of(tables.distinct("subscribers", *columns, where=split_filter))


def load_offer_cases(
    tables: TableCatalog, subscribers: DataFrame | None = None
) -> DataFrame:
    """Join subscribers to past offer outcomes that have valid `treated` and `churned` flags."""
    if subscribers is None:
        subscribers = tables.distinct("subscribers", "study_group", *ATTRIBUTE_COLUMNS)
    has_valid_flags = col("treated").isin(0, 1) & col("churned").isin(0, 1)
    outcomes = tables.distinct(
        "offer_outcomes",
        "treated",
        "churned",
        "market_competition",
        where=has_valid_flags,
    )
    return subscribers.select(*KEYS, *ATTRIBUTE_COLUMNS).join(outcomes, "customer_id")


def load_offer_cohort(
    tables: TableCatalog, subscribers: DataFrame | None = None
) -> Cohort:
    """Build an imputed cohort from `load_offer_cases`."""
    return Cohort.of(load_offer_cases(tables, subscribers), OFFER_NUMERIC_COLUMNS)


def with_competition(subscribers: DataFrame, tables: TableCatalog) -> DataFrame:
    """Add `market_competition` from past offer outcomes; null for unmatched subscribers."""
    competition = tables.distinct("offer_outcomes", "market_competition")
    return subscribers.join(competition, "customer_id", "left")


def load_context_inputs(tables: TableCatalog) -> DataFrame:
    """Load and impute the subscriber columns used to derive base churn."""
    train = load_train_subscribers(tables, *context.INPUTS)
    imputer = Imputer.fit(train, context.NUMERIC_INPUTS, context.CATEGORICAL_INPUTS)
    return imputer.fill(tables.distinct("subscribers", "study_group", *context.INPUTS))


def load_churn_model(tables: TableCatalog) -> HazardModel:
    """Load the stored churn model from the `hazard_terms` table."""
    return HazardModel.from_table(tables.raw("hazard_terms"))


def with_current_baseline(
    model: HazardModel,
    tables: TableCatalog,
    horizons: Sequence[float] = range(MAX_CURVE_MONTH + 1),
) -> HazardModel:
    """Return the model with a baseline hazard at `horizons`, from the current training split."""
    risks = load_train_subscribers(
        tables, "study_group", *targets(), model.risk().alias("risk")
    )
    return replace(
        model,
        baseline=collect_hazard_at_horizons(compute_baseline_hazard(risks), horizons),
    )


def load_customer_values(tables: TableCatalog, *columns: str) -> DataFrame:
    """Load `columns` and the predicted `clv` from `clv_scores`; non-finite CLV becomes null."""
    return tables.distinct(
        "clv_scores", *columns, finite_or_null("predicted_clv").alias("clv")
    )


@contextmanager
def cached_values(tables: TableCatalog) -> Iterator[DataFrame]:
    """Yield cached CLV scores, partitioned and sorted by `customer_id`.

    A join on that key then only needs to shuffle the other side.
    """
    num_partitions = int(tables.spark.conf.get("spark.sql.shuffle.partitions"))
    clv_scores = load_customer_values(tables).repartition(num_partitions, "customer_id")
    clv_scores = clv_scores.sortWithinPartitions("customer_id").persist()
    try:
        clv_scores.count()
        yield clv_scores
    finally:
        clv_scores.unpersist()


def load_scored_customers(
    tables: TableCatalog, model_name: str = "dr_learner"
) -> DataFrame:
    """Load customers whose current `tau_hat` and `clv` are both finite."""
    uplift = scores.get_current_uplift(tables.raw("uplift_scores"), model_name)
    clv_scores = load_customer_values(tables, "study_group")
    return uplift.join(clv_scores, "customer_id").dropna(subset=["tau_hat", "clv"])


def with_scores(
    customers: DataFrame, tables: TableCatalog, model_name: str = "dr_learner"
) -> DataFrame:
    """Add the current `tau_hat`, `tau_se` and `clv`; missing or non-finite values are null."""
    uplift = scores.get_current_uplift(tables.raw("uplift_scores"), model_name)
    clv_scores = load_customer_values(tables)
    return customers.join(uplift, "customer_id", "left").join(
        clv_scores, "customer_id", "left"
    )


def load_priced_candidates(
    tables: TableCatalog, rules: CampaignRules = CampaignRules()
) -> DataFrame:
    """Load scored customers meeting the minimum uplift and price offers on unadjusted uplift."""
    return candidates.add_offer_pricing(
        candidates.filter_by_min_uplift(load_scored_customers(tables), rules), rules
    )
