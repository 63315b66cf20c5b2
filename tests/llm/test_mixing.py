"""Test water-filling allocation of the data mix on worked examples."""

import re

import pytest
from holdfast.llm.mixing import plan_mix, repeat_copies
from tests.compare import collect_rows
from tests.llm import cases, made_up

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Sources with 10, 40, 1,000 and 50 words, plus one with no words.
ROWS = [
    (len(name) * 1_000 + n, "w " * 10, name.strip("-") or None)
    for name, n_docs in {"a": 1, "b-": 4, "c--": 100, "----": 5}.items()
    for n in range(n_docs)
] + [(1, None, "void")]
WEIGHTS = {"a": 5, "b": 1, "c": 4, "void": 1, "absent": 9}


def targets(rows: list[dict]) -> dict:
    return {row["source"]: row["target"] for row in rows}


def plan(spark, rows=ROWS, weights=WEIGHTS, **kwargs):
    docs = made_up.with_clashing_columns(made_up.frame(spark, rows, DOCUMENT_SCHEMA))
    return plan_mix(docs, weights, **kwargs)


def half_of_all(spark):
    return plan(spark, budget=0.5)


half_budget_case = cases.of(half_of_all)


def oversized_mix(spark):
    return repeat_copies(plan(spark, ROWS[:2] * 2 + [(None, "x", None)], [1], budget=9))


def test_plan_mix_avoids_python_udfs_and_text_shuffles(spark, tiny_tables, capsys):
    planned = plan_mix(
        spark.read.parquet(f"{tiny_tables}/documents.parquet"), {None: 1}
    )
    planned.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange hash", capsys.readouterr().out)
    assert set(targets(collect_rows(planned)).values()) == {0}


@pytest.mark.parametrize("weights", [[], [-1], {"a": float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="not negative"):
        plan(spark, weights=weights)
