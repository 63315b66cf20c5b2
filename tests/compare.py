"""Compare results as multisets of rows, with a tolerance for floating-point sums."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.sources.schemas import TABLE_SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows into a dict by unique key: a scalar for one column, otherwise a tuple."""
    rows = collect_rows(df)
    rows_by_key = {
        tuple(row[c] for c in key) if key[1:] else row[key[0]]: row for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    pairs = zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    )
    for actual_row, expected_row in pairs:
        assert list(actual_row) == list(expected_row)
        mismatched = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n  found  {actual_row}\n  wanted {expected_row}"


def _sort_key(row: dict) -> tuple:
    non_floats = [str(value) for value in row.values() if not isinstance(value, float)]
    floats = [value for value in row.values() if isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(value) else round(value, 6) for value in floats
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
