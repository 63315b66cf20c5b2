"""Helpers that start the corpus tests' Spark jobs early so that small jobs run concurrently."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tests import outcomes
from tests.llm import made_up


def of(build: Callable) -> pytest.MarkDecorator:
    """Parametrize a test's `outcome` fixture with the result of `build(spark)`."""

    def query(spark, _):
        return build(spark)

    query.__name__ = build.__name__.strip("<>")
    return outcomes.of(query, "empty_tables")


def parametrize_corpora(query: Callable, *corpora: str) -> pytest.MarkDecorator:
    """Parametrize `outcome` with a query run on sample tables or on the `odd` or `empty` corpus."""

    def make_synthetic_query(corpus: str) -> Callable:
        def run(spark, _, output):
            tables = made_up.edge_case_tables() if corpus == "odd" else {}
            return query(spark, made_up.write_tables(Path(output), **tables))

        return run

    query_cases = [
        (
            (query, corpus)
            if corpus.endswith("_tables")
            else (make_synthetic_query(corpus), "empty_tables")
        )
        for corpus in corpora
    ]
    return pytest.mark.parametrize("outcome", query_cases, indirect=True, ids=corpora)


def sql(outcome: outcomes.Outcome, statement: str) -> pa.Table:
    """Run a DuckDB statement against the query's input tables."""
    synthetic_paths = list(Path(outcome.output).glob("*.parquet"))
    with duckdb.connect() as connection:
        for path in synthetic_paths or Path(outcome.data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def texts(outcome: outcomes.Outcome) -> dict[int, str | None]:
    return column_by_key(sql(outcome, "FROM documents"), "text")


def column_by_key(table: pa.Table, column: str, key: str = "doc_id") -> dict:
    """Map each `key` value to its `column` value, asserting that keys are unique."""
    values_by_key = dict(
        zip(table[key].to_pylist(), table[column].to_pylist(), strict=True)
    )
    assert len(values_by_key) == len(table)
    return values_by_key
