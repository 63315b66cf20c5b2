"""Test that multi-step jobs return the same rows when all executors are lost after each step."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from holdfast.llm import queries
from holdfast.llm.spelling import group_variants, explode_words
from tests.failures import simulate_executor_loss
from tests.llm import made_up


def test_executor_loss_forces_recomputation(spark):
    reads = spark.sparkContext.accumulator(0)
    rdd = (
        spark.sparkContext.range(10).map(lambda _: reads.add(1)).repartition(2).cache()
    )
    assert rdd.count() == rdd.count() == reads.value == 10
    simulate_executor_loss(spark)
    assert rdd.count() == 10 and reads.value == 20


def spelling_groups(spark, data_dir):
    return group_variants(
        explode_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )


JOBS = [
    corpus_pipeline.run,
    queries.embedding_links,
    queries.stored_tokens,
    spelling_groups,
]


@pytest.mark.parametrize(
    "query", [*JOBS, queries.importance_draw, queries.benchmark_leaks]
)
def test_executor_loss_does_not_change_results(spark, tmp_path, monkeypatch, query):
    data_dir = made_up.write_tables(tmp_path, **made_up.edge_case_tables())
    losses = []

    def run_query() -> Counter:
        return Counter(map(repr, query(spark, data_dir).collect()))

    def with_executor_loss(step):
        def wrapper(*args, **kwargs):
            result = step(*args, **kwargs)
            simulate_executor_loss(spark)
            losses.append(step)
            return result

        return wrapper

    baseline = run_query()
    for cls, name in (
        (type(spark.range(0)), "checkpoint"),
        (DataFrameWriter, "parquet"),
    ):
        monkeypatch.setattr(cls, name, with_executor_loss(getattr(cls, name)))
    assert run_query() == baseline
    assert baseline and losses
