"""Scoring for proportional-hazards models, either loaded from a table or fitted by this library."""

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, expr, lit

from holdfast.functions.sql import (
    double_sql,
    double_array_sql,
    quote_identifier,
    string_array_sql,
)
from holdfast.models.features import Feature
from holdfast.operators.summaries import create_local_dataframe, collect_parameters
from holdfast.operators.survival import StepFunction
from holdfast.sources.folders import Folder
from holdfast.sources.schemas import CATEGORICAL_COLUMNS, TABLE_SCHEMAS, NUMERIC_COLUMNS

MAX_TERMS = 20_000


class Term(NamedTuple):
    """An additive term of the log hazard. `feature` is None if no source column matches."""

    name: str
    feature: Feature | None
    coefficient: float
    mean: float

    @property
    def sql(self) -> str:
        """SQL for the term. Null and non-finite values contribute 0, as with mean imputation."""
        if self.feature is None:
            return double_sql(0)
        value = self.feature.sql
        effect = f"{double_sql(self.coefficient)} * ({value} - {double_sql(self.mean)})"
        return f"IF(abs({value}) < {double_sql('inf')}, {effect}, {double_sql(0)})"


@dataclass(frozen=True)
class HazardModel:
    """Predicts relative churn risk and, given a baseline hazard, survival probabilities."""

    terms: list[Term]
    baseline: StepFunction | None = None

    @classmethod
    def from_table(cls, hazard_terms: DataFrame) -> "HazardModel":
        """Read a table of `feature`, `source_column`, `category`, `coefficient`, `train_mean`."""
        terms = []
        for row in collect_parameters(hazard_terms, "terms", MAX_TERMS):
            columns = NUMERIC_COLUMNS if row.category is None else CATEGORICAL_COLUMNS
            is_known_column = row.source_column in columns
            feature = (
                Feature(row.source_column, row.category) if is_known_column else None
            )
            terms.append(Term(row.feature, feature, row.coefficient, row.train_mean))
        return cls(sorted(terms, key=lambda term: term.name))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the terms that match a source column, in the schema `from_table` expects."""
        rows = [
            {
                "feature": term.name,
                "source_column": term.feature.column,
                "category": term.feature.level,
                "coefficient": term.coefficient,
                "train_mean": term.mean,
            }
            for term in self.terms
            if term.feature
        ]
        return create_local_dataframe(spark, rows, TABLE_SCHEMAS["hazard_terms"].schema)

    def contributions(self) -> Column:
        """Return an array of each term's contribution to the row's log hazard."""
        return expr(double_array_sql(term.sql for term in self.terms))

    def risk(self) -> Column:
        """Return the row's hazard relative to a customer at the training means."""
        exprs, terms_by_column = [], defaultdict(list)
        for term in self.terms:
            if term.feature and term.feature.level is None:
                exprs.append(term.sql)
            elif term.feature:
                terms_by_column[term.feature.column].append(term)
        exprs += [
            _levels_sql(column, terms) for column, terms in terms_by_column.items()
        ]
        return expr(f"exp({' + '.join(exprs) or 0})")

    def survival(self, horizon: float, risk: Column) -> Column:
        """Return the probability that a customer with the given `risk` survives past `horizon`."""
        if self.baseline is None:
            raise ValueError(
                "the model has no baseline; `survival.hazard_at` gives it one"
            )
        baseline_hazard = self.baseline.at(horizon)
        return exp(-baseline_hazard * risk) if baseline_hazard else lit(1.0)

    def save(self, folder: Folder) -> None:
        (folder / "model.json").write_document(
            {
                "terms": [term._asdict() for term in self.terms],
                "baseline": self.baseline and self.baseline._asdict(),
            }
        )

    @classmethod
    def load(cls, folder: Folder) -> "HazardModel":
        document = (folder / "model.json").read_document("saved Cox model")
        terms = [
            Term(**term | {"feature": term["feature"] and Feature(*term["feature"])})
            for term in document["terms"]
        ]
        return cls(terms, document["baseline"] and StepFunction(**document["baseline"]))


def _levels_sql(column: str, terms: list[Term]) -> str:
    """Build SQL summing a column's indicator terms, using a lookup to keep generated code small."""
    effects = defaultdict(float)
    for term in terms:
        effects[term.feature.level] += term.coefficient
    offset = sum(term.coefficient * term.mean for term in terms)
    lookup = double_array_sql(
        double_sql(effect - offset) for effect in (0.0, *effects.values())
    )
    position = (
        f"int(array_position({string_array_sql(effects)}, {quote_identifier(column)}))"
    )
    return f"coalesce(get({lookup}, {position}), 0)"
