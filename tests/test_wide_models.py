"""Test sparse encoding and the sparse Cox fit against the dense versions and the likelihood."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count_if, expr, spark_partition_id

from holdfast.functions.vectors import vector_entries
from holdfast.jobs.wide_risk import fit_wide_risk, wide_risk_job
from holdfast.models import vocabulary
from holdfast.models.training import sum_over_partitions
from holdfast.models.vocabulary import SparseEncoder
from holdfast.plans.inputs import load_survival_cohort


@pytest.mark.parametrize(
    "limit", [1 << 20, 200, 0], ids=["broadcast", "mixed", "shuffled"]
)
def test_encoder_sorts_levels_and_encodes_unseen_as_zeros(
    spark, folder, monkeypatch, limit
):
    monkeypatch.setattr(vocabulary, "BROADCAST_BYTES", limit)
    schema = "id int, size double, never double, plan string, zone int"
    train_rows = [
        (0, 1.0, None, "b", 7),
        (1, 3.0, None, "B", 10),
        (2, 9.0, None, "b", 7),
    ]
    train_df = spark.createDataFrame([*train_rows, (3, None, None, "", 7)], schema)
    SparseEncoder.fit(train_df, ["size", "never"], ["plan", "zone"]).save(folder)
    encoder = SparseEncoder.load(folder)
    names = [
        row.feature for row in encoder.features().orderBy("feature_index").collect()
    ]
    assert names == ["size", "plan_", "plan_B", "plan_b", "zone_10", "zone_7"]

    new_rows = [(4, np.inf, 1.0, None, None), (5, 0.1, 1.0, "b ", 8)]
    test_df = spark.createDataFrame([train_rows[1], *new_rows], schema)
    actual = {
        r.id: (list(r.features), r.unseen_levels)
        for r in encoder.encode(test_df).collect()
    }
    assert actual == {
        1: ([3, 0, 1, 0, 1, 0], 0),
        4: ([3, 0, 0, 1, 0, 1], 0),
        5: ([0.1, 0, 0, 0, 0, 0], 2),
    }


def test_encodes_million_levels_without_collecting_to_driver(spark, monkeypatch):
    df_class, row_counts = type(spark.range(0)), []
    for name in ("collect", "toArrow"):

        def record_row_count(df, action=getattr(df_class, name)):
            row_counts.append(len(result := action(df)))
            return result

        monkeypatch.setattr(df_class, name, record_row_count)
    # Skew the data so that a third of the rows share one level.
    skewed_df = spark.range(1_500_000).selectExpr(
        "id", "lpad(least(id, 999999), 7, '0') AS code"
    )
    encoder = SparseEncoder.fit(skewed_df, [], ["code"])
    encoded_df = encoder.encode(skewed_df).select("id", *vector_entries("features"))
    correct_count = count_if(
        expr("indices = array(int(least(id, 999999))) AND size = 1000000")
    )
    partitions = (
        encoded_df.groupBy(spark_partition_id())
        .agg(correct_count.alias("rows"))
        .collect()
    )
    assert (
        sum(partition.rows for partition in partitions) == 1_500_000
        and max(row_counts) <= 50_001
    )


def make_high_cardinality_data() -> pd.DataFrame:
    """Generate synthetic customers on 6,000 tariffs, a few common and most rare."""
    rng, size = np.random.default_rng(1), 40_000
    tariff = np.where(
        np.arange(size) < 6_000, np.arange(size), rng.zipf(1.3, size) % 6_000
    )
    charges = rng.uniform(20, 110, size)
    months = rng.exponential(
        30 / np.exp(rng.normal(0, 0.7, 6_000)[tariff] + 0.01 * charges)
    )
    return pd.DataFrame(
        {
            "customer_id": np.arange(size).astype(str),
            "study_group": "train",
            "tariff": tariff,
        }
        | {
            "charges": charges,
            "constant": 0.1,
            "duration": np.minimum(months, 24).astype(int),
        }
        | {"churned": (months < 24).astype(int)}
    )


def fit_tariff_model(spark, _, output):
    customers = spark.createDataFrame(make_high_cardinality_data())
    return fit_wide_risk(customers, ["tariff"], ["charges", "constant"], output=output)


def fit_without_churn_events(spark, _, output):
    customers = spark.createDataFrame(
        make_high_cardinality_data().head(50).assign(churned=0)
    )
    return fit_wide_risk(customers, ["tariff"], ["charges"], output=output)


def test_rejects_outcome_column_as_feature(spark, tiny_tables):
    with pytest.raises(ValueError, match="tenure"):
        wide_risk_job(spark, tiny_tables, numeric=["tenure"])


@pytest.mark.parametrize("tasks", [6, 12])
def test_sum_collects_one_value_per_feature_regardless_of_task_count(
    spark, monkeypatch, tasks
):
    df_class = type(spark.range(0))
    collected_bytes = []
    width = 30_000

    def record_collected_bytes(df, action=df_class.toArrow):
        collected_bytes.append((table := action(df)).nbytes)
        return table

    def partial_sum(batches) -> np.ndarray:
        return np.arange(float(width)) * sum(map(len, batches))

    monkeypatch.setattr(df_class, "toArrow", record_collected_bytes)
    total = sum_over_partitions(
        spark.range(60, numPartitions=tasks), tasks, partial_sum, (width,)
    )
    assert np.array_equal(total, 60 * np.arange(width))
    assert sum(collected_bytes) < 1.1 * total.nbytes
