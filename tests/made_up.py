"""Test data builders. All customers, scores and malformed lines are synthetic."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.sources.schemas import (
    CATEGORICAL_COLUMNS,
    TABLE_SCHEMAS,
    SUBSCRIBER_FIELDS,
    TREE_NODES,
)

START = datetime(2025, 1, 6, tzinfo=UTC)
NULL_AND_NON_FINITE = (None, math.nan, math.inf, -math.inf)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    TREE_NODES: pa.list_(
        pa.struct(
            dict.fromkeys(["source_column", "category"], pa.string())
            | {"threshold": pa.float64()}
            | dict.fromkeys(["if_true", "if_false", "if_missing"], pa.int32())
            | {"leaf_value": pa.float64()}
        )
    ),
}
_STANDARD_LEVELS = dict.fromkeys(CATEGORICAL_COLUMNS, ("No", "Yes")) | {
    "gender": ("Female", "Male"),
    "internet_service": ("DSL", "Fiber optic", "No"),
    "contract": ("Month-to-month", "One year", "Two year"),
    "payment_method": ("Credit card", "Mailed check"),
}
_EDGE_CASE_LEVELS = (
    None,
    None,
    "",
    "yes",
    "Yes ",
    "café",
    "café",
    "a.b, \"c\" `d` 'e'\\",
    "😀",
)
_EDGE_CASE_TOTALS = (None, "", " 1e3 ", "$5", "1,200", "NaN", ".5", "1e999")
_EDGE_CASE_NOTES = ("", " ", 'a\nb,"c"\\', "a\r\nb\r", "#x", "null", "x" * 30_000)
_EDGE_CASE_GROUPS = ("Train", "", "007", "a/b=c %20", "näh")


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in `folder` and return the folder path."""
    for name, rows in tables.items():
        schema = pa.schema(
            {c: _ARROW_TYPES[dtype] for c, dtype in TABLE_SCHEMAS[name].columns.items()}
        )
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"part-{part_number}.parquet",
        )
    return str(folder)


def make_subscriber(customer_id: str, **overrides) -> dict:
    """Build a valid subscriber row in the training group, with optional field overrides."""
    categorical = {name: levels[0] for name, levels in _STANDARD_LEVELS.items()}
    numeric = {
        "senior_citizen": 0,
        "tenure": 12,
        "monthly_charges": 50.0,
        "total_charges": "600",
    }
    other = {
        "customer_id": customer_id,
        "churn": "No",
        "study_group": "train",
        "notes": None,
    }
    return categorical | numeric | other | overrides


def make_csv_record(customer_id: str, **overrides) -> str:
    row = make_subscriber(customer_id, **overrides)
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row[name] for name in SUBSCRIBER_FIELDS)
    return buffer.getvalue().removesuffix("\r\n")


def make_line(line_id: int, text: str | None, week: int = 0) -> dict:
    exported_at = START + timedelta(weeks=week)
    return {
        "line_id": line_id,
        "file_name": f"week{week}.csv",
        "exported_at": exported_at,
        "received_at": exported_at,
        "csv_line": text,
    }


def make_forecast(customer_id: str, predicted_clv: float | None, **overrides) -> dict:
    row = {
        "customer_id": customer_id,
        "study_group": "train",
        "predicted_clv": predicted_clv,
    }
    return row | overrides


def empty_tables() -> dict[str, list[dict]]:
    return {name: [] for name in TABLE_SCHEMAS}


def _edge_case_hazard_terms() -> list[dict]:
    terms = [
        ("charges", "monthly_charges", None, 0.01, 60.0),
        ("senior", "senior_citizen", None, 0.0, 0.2),
        ("monthly", "contract", "Month-to-month", 0.8, 0.5),
        ("quoted", "partner", _EDGE_CASE_LEVELS[-2], -0.4, 0.1),
        ("blank", "gender", "", 0.3, 0.1),
        ("level of a number", "tenure", "12", 5.0, 0.5),
        ("number of a level", "contract", None, 5.0, 0.5),
        ("no such column", "colour", "red", 5.0, 0.5),
    ]
    return [
        dict(zip(TABLE_SCHEMAS["hazard_terms"].columns, term, strict=True))
        for term in terms
    ]
