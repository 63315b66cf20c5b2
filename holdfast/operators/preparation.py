"""Survival targets, dataset splits and the lineage manifest for a subscriber table."""

import logging
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    current_timestamp,
    greatest,
    isnull,
    lit,
    md5,
    when,
    xxhash64,
)

from holdfast.functions.draws import seeded_hash
from holdfast.functions.numeric import ceil_div, flag, or_zero
from holdfast.functions.text import full_match
from holdfast.operators.ordering import with_running_totals
from holdfast.settings import SEED, TEST, TRAIN, VAL

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = (
    "study_group string, row_count bigint, customers bigint, churn_rate double, "
    "feature_count bigint, seed int, content_hash string, input_name string, run_at timestamp"
)


def filter_study_groups(df: DataFrame, *groups: str) -> DataFrame:
    """Return the rows in the given study groups."""
    return df.where(col("study_group").isin(*groups))


def targets(keep_negative: bool = False) -> list[Column]:
    """Return the `churned` and `duration` target columns.

    `churned` is 1 when `churn` is "yes" (case-insensitive). `duration` is `tenure` with nulls
    filled with 0. Negative tenure is clipped to 0, unless `keep_negative` keeps it for validation.
    """
    duration = or_zero("tenure") if keep_negative else greatest("tenure", lit(0))
    # Use a regex because `lower` takes seconds to load its case-mapping tables on each executor.
    return [
        flag(full_match("churn", "(?i)yes")).alias("churned"),
        duration.alias("duration"),
    ]


def with_targets(subscribers: DataFrame, keep_negative: bool = False) -> DataFrame:
    """Add or replace the `churned` and `duration` columns defined by `targets`."""
    return subscribers.drop("churned", "duration").select("*", *targets(keep_negative))


def warn_on_missing_tenure(subscribers: DataFrame) -> None:
    """Log how many customers have no tenure, if any."""
    missing_count = (
        subscribers.where(isnull("tenure")).select("customer_id").distinct().count()
    )
    if missing_count:
        log.warning(
            "%d customers have no tenure; their duration is taken as 0", missing_count
        )


def stratified_split(
    customers: DataFrame,
    stratify_col: str = "churned",
    holdout_fraction: Fraction = Fraction(3, 10),
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column that assigns each customer to train, validation or test.

    Exactly `holdout_fraction` of each stratum, rounded up, is halved into test and validation.
    Customers are ordered by a hash of their ID, so row order and file layout have no effect.
    """
    holdout_size = ceil_div(
        col("group_size") * holdout_fraction.numerator, holdout_fraction.denominator
    )
    split = (
        when(col("place") <= ceil_div(holdout_size, 2), TEST)
        .when(col("place") <= holdout_size, VAL)
        .otherwise(TRAIN)
    )
    ranked_df = _rank_randomly_within_strata(customers, stratify_col, "split", seed)
    return ranked_df.select(*customers.columns, split.alias("split"))


def assign_stratified_folds(
    customers: DataFrame, stratify_col: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 0-based `fold` column, assigned round-robin within each randomly ordered stratum."""
    fold = (col("place") % num_folds).cast("int")
    ranked_df = _rank_randomly_within_strata(customers, stratify_col, "fold", seed)
    return ranked_df.select(*customers.columns, fold.alias("fold"))


def _rank_randomly_within_strata(
    customers: DataFrame, stratify_col: str, namespace: str, seed: int
) -> DataFrame:
    hashed_df = customers.withColumn(
        "_draw", seeded_hash(namespace, "customer_id", seed=seed)
    )
    return with_running_totals(hashed_df, ["_draw", "customer_id"], [stratify_col])


def _content_hash(df: DataFrame) -> Column:
    """Return an aggregate that hashes the rows as a multiset, ignoring order and file layout.

    `xxhash64` skips nulls, so each column's null indicator is hashed as well.
    """
    hash_inputs = [*df.columns, *(isnull(name) for name in df.columns)]
    hash_sums = [
        F.sum(xxhash64(lit(salt), *hash_inputs).cast("decimal(38,0)"))
        for salt in (0, 1)
    ]
    return md5(concat_ws(":", count("*"), *hash_sums))


def compute_fingerprint(df: DataFrame) -> str:
    """Return a content hash that changes when a row is modified, added, duplicated or removed."""
    return df.agg(_content_hash(df)).first()[0]


def build_manifest(
    subscribers: DataFrame, input_name: str, feature_count: int, seed: int = SEED
) -> DataFrame:
    """Return summary statistics and lineage metadata per study group, including duplicate rows."""
    return (
        with_targets(subscribers)
        .groupBy("study_group")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            avg("churned").alias("churn_rate"),
            lit(feature_count).cast("long").alias("feature_count"),
            lit(seed).alias("seed"),
            _content_hash(subscribers).alias("content_hash"),
            lit(input_name).alias("input_name"),
            current_timestamp().alias("run_at"),
        )
    )
