"""Tests comparing distributed ranks, running sums, percentiles and samples with pandas."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from holdfast.functions.draws import uniform
from holdfast.operators import skew, summaries
from holdfast.operators.distributions import percentiles, spearman
from holdfast.operators.ordering import (
    rank_bin,
    with_running_totals,
    prune_to_shortlist,
    with_value_ranks,
)
from tests.compare import collect_by_key


def make_skewed_data(num_rows: int) -> pd.DataFrame:
    """Generate data with most rows in one group and over a third sharing one `x` value."""
    rng = np.random.default_rng(num_rows)
    return pd.DataFrame(
        {
            "customer_id": [f"C{i:06d}" for i in rng.permutation(num_rows)],
            "team": [
                "alone",
                *rng.choice(["big", "small"], num_rows - 1, p=[0.9, 0.1]),
            ],
            "x": np.where(
                rng.random(num_rows) < 0.4, 1.0, rng.lognormal(size=num_rows)
            ),
            "y": rng.integers(1, 6, num_rows).astype(float),
        }
    )


def test_running_totals_accumulate_across_partitions(spark, any_size):
    pdf = make_skewed_data(500).replace({"team": {"small": None}})
    actual = with_running_totals(
        spark.createDataFrame(pdf), [desc("x"), "customer_id"], ["team"], ["y"]
    )
    actual = actual.toPandas().set_index("customer_id").sort_index()
    sorted_pdf = pdf.sort_values(["x", "customer_id"], ascending=[False, True])
    groups = sorted_pdf.set_index("customer_id").groupby("team", dropna=False).y
    assert actual.place.equals(groups.cumcount().sort_index() + 1)
    assert actual.running_y.equals(groups.cumsum().sort_index())
    assert actual.total_y.equals(groups.transform("sum").sort_index())
    assert actual.group_size.equals(groups.transform("size").sort_index())


def test_rank_bins_match_pandas_qcut(spark):
    sizes = (12, 25, 100, 257)
    ranks_pdf = pd.DataFrame(
        [(n, p + 1) for n in sizes for p in range(n)], columns=["n", "place"]
    )
    df = spark.createDataFrame(ranks_pdf).withColumnRenamed("n", "group_size")
    expected = ranks_pdf.groupby("n").place.transform(
        lambda p: pd.qcut(p, 10, labels=False)
    )
    assert [row[0] for row in df.select(rank_bin()).collect()] == expected.tolist()


def test_tied_values_get_equal_ranks(spark, any_size):
    pdf = make_skewed_data(300)
    actual = with_value_ranks(
        spark.createDataFrame(pdf), ["x", "y"], ["team"]
    ).toPandas()
    assert sorted(actual.customer_id) == sorted(pdf.customer_id)
    for name in ("x", "y"):
        values = actual.groupby("team")[name]
        assert (actual[f"{name}_mean_rank"] == values.rank()).all()
        assert (actual[f"{name}_dense_rank"] == values.rank("dense")).all()


def test_spearman_correlation_matches_pandas(spark):
    pdf = make_skewed_data(300)
    actual = spearman(spark.createDataFrame(pdf), "x", "y").first()
    assert actual.spearman == pytest.approx(pdf.x.rank().corr(pdf.y.rank()))


@pytest.mark.parametrize("size", [9, 4_500, 150_000])
def test_percentiles_are_exact(spark, any_size, size):
    pdf = make_skewed_data(size)
    probabilities = [Fraction(n, 100) for n in (80, 0, 5, 35, 50, 99, 100)]
    actual = percentiles(
        spark.createDataFrame(pdf).repartition(5), "x", probabilities, ["team"]
    )
    for team, row in collect_by_key(actual, "team").items():
        expected = np.quantile(pdf.x[pdf.team == team], np.array(probabilities, float))
        assert row["percentiles"] == pytest.approx(expected, rel=1e-12)


def test_percentiles_handle_signed_extreme_and_clustered_values(spark):
    clustered = [1 + step * 1e-12 for step in range(50)]
    values = [
        -1e300,
        -2.0,
        -1.999,
        -5e-324,
        -0.0,
        0.0,
        5e-324,
        *clustered,
        *(-v for v in clustered),
        1e300,
    ]
    probabilities = [
        Fraction(step, len(values) - 1) for step in range(0, len(values), 3)
    ]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "x double")
    assert (
        percentiles(df, "x", probabilities).first().percentiles == sorted(values)[::3]
    )


def test_shortlist_retains_all_rows_reachable_within_budget(spark, any_size):
    pdf = make_skewed_data(2000)
    shortlist, max_group_size = prune_to_shortlist(
        spark.createDataFrame(pdf), "x", col("y"), 90, ["team"]
    )
    shortlist = shortlist.toPandas()
    sorted_pdf = pdf.sort_values("x", ascending=False)
    reachable_pdf = sorted_pdf[
        sorted_pdf.groupby("team").y.cumsum() - sorted_pdf.y <= 90
    ]
    assert set(reachable_pdf.customer_id) <= set(shortlist.customer_id)
    assert len(shortlist) < 1.5 * len(reachable_pdf)
    assert max_group_size in (None, shortlist.team.value_counts().max())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_distributes_hot_key_and_preserves_rows(spark, how):
    df = spark.range(0, 6_000, 1, 24).selectExpr(
        "id", "if(id % 3 = 0, nullif(id, 3), -1) AS key"
    )
    lookup_df = (
        spark.range(-1, 3_000).selectExpr("id AS key", "-id AS value").hint("merge")
    )
    joined_df = skew.spread_join(df, lookup_df, ["key"], how)
    assert (
        len(skew.find_hot_keys(df, ["key"])) == 1
        and skew.find_hot_keys(df, ["id"]) == []
    )
    assert set(joined_df.collect()) == set(df.join(lookup_df, "key", how).collect())
    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == (6_000 if how == "left" else 4_999) and max(sizes) < 3_000


def test_large_summary_join_distributes_skewed_null_key(spark, monkeypatch):
    monkeypatch.setattr(summaries, "FEW_ROWS", 10)
    df = spark.range(0, 6_000, 1, 24).selectExpr(
        "if(id % 3 = 0, int(id), NULL) AS team"
    )
    summary_df = (
        spark.range(6_000)
        .selectExpr("nullif(id, 1) AS team", "id AS figure")
        .hint("merge")
    )
    matched_df = summaries.join_summary(df, summary_df, ["team"]).where(
        "figure = coalesce(team, 1)"
    )
    sizes = [
        row["count"]
        for row in matched_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 6_000 and max(sizes) < 3_000
