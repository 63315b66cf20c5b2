"""Feature definitions and per-model feature selection.

Features are expressions over subscriber columns, assembled into an array only when passed to a
model. They cannot be separate columns because levels are case-sensitive and column names are not.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.errors import InvalidDataError
from holdfast.functions.sql import double_array_sql, quote_identifier, text_sql

# Prevent target leakage: tenure is the survival target, and value is derived from the charges.
SURVIVAL_EXCLUDED_COLUMNS = ("tenure",)
VALUE_EXCLUDED_COLUMNS = ("monthly_charges", "total_charges", "tenure")


class Feature(NamedTuple):
    """A numeric column or 0/1 level indicator, optionally multiplied by the `times` column."""

    column: str
    level: str | None = None
    times: str | None = None

    @property
    def name(self) -> str:
        base_name = self.column if self.level is None else f"{self.column}_{self.level}"
        return f"{self.times}*{base_name}" if self.times else base_name

    @property
    def sql(self) -> str:
        return self.sql_if()

    def sql_if(self, **overrides: int) -> str:
        """Return the feature's SQL, replacing the columns in `overrides` with constants."""
        expr = str(overrides.get(self.column, quote_identifier(self.column)))
        if self.level is not None:
            expr += f" = {text_sql(self.level)}"
        expr = f"CAST({expr} AS DOUBLE)"
        return (
            f"{expr} * {overrides.get(self.times, quote_identifier(self.times))}"
            if self.times
            else expr
        )


def feature_array(features: Sequence[Feature], **overrides: int) -> Column:
    """Assemble features into a double array, replacing columns in `overrides` with constants."""
    return F.expr(double_array_sql(feature.sql_if(**overrides) for feature in features))


def source_columns(features: Sequence[Feature]) -> list[str]:
    """Return the distinct source columns of the features."""
    names = [name for f in features for name in (f.column, f.times) if name]
    return list(dict.fromkeys(names))


def as_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list. Runs on executors."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def select_survival_features(features: Sequence[Feature]) -> list[Feature]:
    """Return the features allowed in a survival model."""
    return [
        feature
        for feature in features
        if feature.column not in SURVIVAL_EXCLUDED_COLUMNS
    ]


def select_value_features(features: Sequence[Feature]) -> list[Feature]:
    """Return the features allowed in a customer value model."""
    return [
        feature for feature in features if feature.column not in VALUE_EXCLUDED_COLUMNS
    ]


def treatment_features(
    features: Sequence[Feature], interactions: bool = False
) -> list[Feature]:
    """Return the features plus `treated` and, optionally, its interaction with each feature."""
    interaction_terms = (
        [feature._replace(times="treated") for feature in features]
        if interactions
        else []
    )
    return [*features, Feature("treated"), *interaction_terms]


def check_target_leakage(names: Sequence[str]) -> None:
    """Raise if any value-model feature name contains a charges or tenure column name."""
    leaking_names = [
        name for name in names if any(col in name for col in VALUE_EXCLUDED_COLUMNS)
    ]
    if leaking_names:
        raise InvalidDataError(
            f"value-model features would leak: {', '.join(leaking_names)}"
        )
