"""Helpers to run a query or job once and share its result across tests."""

import inspect
import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from holdfast.plans.inputs_sql import IMPUTED_CTES
from holdfast.sources.versions import latest
from tests.compare import run_sql


def of(query: Callable, *datasets: str) -> pytest.MarkDecorator:
    """Parametrize the `outcome` fixture to run `query` on each named dataset."""
    cases = [
        pytest.param((query, name), id=f"{query.__name__}-{name}") for name in datasets
    ]
    return pytest.mark.parametrize("outcome", cases, indirect=True)


class Outcome(NamedTuple):
    spark: SparkSession
    query: Callable
    data_dir: str
    output: str
    table: pa.Table

    @classmethod
    def of(
        cls, spark: SparkSession, query: Callable, data_dir: str, output: str
    ) -> "Outcome":
        accepts_output = "output" in inspect.signature(query).parameters
        result = (
            query(spark, data_dir, output=output)
            if accepts_output
            else query(spark, data_dir)
        )
        return cls(spark, query, data_dir, output, result.toArrow())

    @property
    def frame(self) -> pd.DataFrame:
        return self.table.to_pandas()

    @property
    def subscribers(self) -> pd.DataFrame:
        """Deduplicated input subscribers with imputed values, plus `duration` and `churned`."""
        return self.sql(f"""
            WITH {IMPUTED_CTES} SELECT filled.*, duration, churned
            FROM filled JOIN members USING (customer_id)""")

    @property
    def held_out(self) -> pd.DataFrame:
        """Result rows for customers outside the training group, joined to their subscriber data."""
        return self.frame.merge(self.subscribers).query("study_group != 'train'")

    @property
    def stored(self) -> Path:
        return Path(latest(self.spark, self.output).path)

    def document(self, name: str):
        return json.loads((self.stored / name).read_text())

    def sql(self, statement: str) -> pd.DataFrame:
        """Run a DuckDB SQL statement against the query's input tables."""
        return run_sql(statement, self.data_dir).to_pandas()
