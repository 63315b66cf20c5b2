"""Tests for physical plan properties that determine whether a job scales to very large tables."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id
from holdfast.operators import summaries
from holdfast.operators.ordering import with_running_totals
from holdfast.plans import inputs, survival
from holdfast.sources.tables import TableCatalog

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
JIT_LIMIT = 8000


@pytest.fixture
def explain(spark, capsys):
    """Yield a function returning plan text, with AQE and auto-broadcast off to mimic large tables."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)

    def get_plan_text(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    yield get_plan_text
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def tables(spark, tiny_tables) -> TableCatalog:
    return TableCatalog(spark, tiny_tables)


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_micro_batch_join_does_not_shuffle_cached_customer_values(explain, tables):
    with inputs.cached_values(tables) as values_df:
        plan = explain(
            tables.raw("uplift_scores").join(values_df, "customer_id"), "simple"
        )
    assert plan.split("InMemoryTableScan")[0].count("Exchange") == 1


def test_three_tables_are_joined_with_one_shuffle_each(explain, tables):
    plan = explain(inputs.with_scores(inputs.load_context_inputs(tables), tables))
    assert steps(plan).count("Exchange") == 3
    assert not re.search(r"ReadSchema:.*(notes|gender)", plan)


def test_running_totals_avoid_single_partition_python_udfs_and_cross_joins(
    explain, tables
):
    ranked_df = with_running_totals(
        inputs.load_customer_values(tables).dropna(),
        ["clv", "customer_id"],
        sums=["clv"],
    )
    assert not re.search(
        "SinglePartition|Python|Cartesian|NestedLoop", explain(ranked_df)
    )


def test_tied_values_are_distributed_across_partitions(spark):
    df = spark.range(0, 4000, 1, 2).selectExpr(
        "string(id) AS id", "id DIV 5000 AS value"
    )
    ranked_df = with_running_totals(df, ["value", "id"])
    sizes = [
        row["count"]
        for row in ranked_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 4 and max(sizes) < 1500


def test_summary_is_broadcast_only_within_row_threshold(explain, spark, monkeypatch):
    monkeypatch.setattr(summaries, "FEW_ROWS", 10)
    for size, expected_broadcasts in ((10, 1), (11, 0)):
        summary_df = spark.range(size).withColumn("x", -col("id"))
        joined_df = summaries.join_summary(spark.range(99), summary_df, ["id"])
        assert (
            steps(explain(joined_df)).count("BroadcastExchange") == expected_broadcasts
        )
