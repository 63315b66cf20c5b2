"""Missing-value imputation and one-hot encoding, fitted on training data only."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from holdfast.errors import InvalidDataError
from holdfast.functions.numeric import finite_or_null, is_finite
from holdfast.functions.sql import quote_identifier, string_array_sql
from holdfast.models.features import (
    SURVIVAL_EXCLUDED_COLUMNS,
    VALUE_EXCLUDED_COLUMNS,
    Feature,
)
from holdfast.operators.distributions import MEDIAN, compute_percentiles_from_counts
from holdfast.operators.summaries import create_local_dataframe, collect_if_small
from holdfast.sources.folders import Folder
from holdfast.sources.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from holdfast.sources.scratch import materialise

MAX_LEVELS = 20_000


def value_counts(
    df: DataFrame,
    numeric: Sequence[str] = NUMERIC_COLUMNS,
    categorical: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Count `rows` per `source_column` and finite `number` or non-null `level` in one pass."""
    # Spark aggregates much faster on non-null grouping keys, so the unused key is 0 or empty.
    structs = [
        f"struct(CAST({quote_identifier(name)} AS DOUBLE) AS number, '' AS level)"
        for name in numeric
    ]
    structs += [
        f"struct(0D AS number, {quote_identifier(name)} AS level)"
        for name in categorical
    ]
    counts_df = (
        df.selectExpr(f"posexplode(array({', '.join(structs)})) AS (position, cell)")
        .select("position", "cell.*")
        .where(is_finite("number") & isnotnull("level"))
        .groupBy("position", "number", "level")
        .count()
    )
    is_numeric = col("position") < len(numeric)
    return counts_df.select(
        get(lit([*numeric, *categorical]), "position").alias("source_column"),
        when(is_numeric, col("number")).alias("number"),
        when(~is_numeric, col("level")).alias("level"),
        col("count").alias("rows"),
    )


def feature_audit(train_df: DataFrame) -> DataFrame:
    """Report each encoded feature's training row count, eligible models and leakage flag."""
    # Include numeric columns as features even if they have no finite values.
    numeric_rows = [{"source_column": name, "rows": 0} for name in NUMERIC_COLUMNS]
    counts_df = value_counts(train_df)
    counts_df = (
        counts_df.unionByName(
            create_local_dataframe(
                train_df.sparkSession, numeric_rows, counts_df.schema
            )
        )
        .groupBy(
            "source_column", concat_ws("_", "source_column", "level").alias("feature")
        )
        .agg(F.sum("rows").alias("rows"))
    )
    in_value_model = ~col("source_column").isin(*VALUE_EXCLUDED_COLUMNS)
    return counts_df.select(
        "feature",
        "source_column",
        col("rows").alias("train_rows"),
        (~col("source_column").isin(*SURVIVAL_EXCLUDED_COLUMNS)).alias("in_survival"),
        in_value_model.alias("in_clv"),
        lit(True).alias("in_uplift"),
        (in_value_model & col("feature").rlike("|".join(VALUE_EXCLUDED_COLUMNS))).alias(
            "leaks"
        ),
    )


@dataclass(frozen=True)
class Imputer:
    """Imputes numeric columns with the exact median and categorical columns with the mode.

    Ties resolve to the smallest level. Columns with no training values are not imputed.
    """

    medians: dict[str, float | None]
    modes: dict[str, str | None]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str] = NUMERIC_COLUMNS,
        categorical: Sequence[str] = CATEGORICAL_COLUMNS,
    ) -> "Imputer":
        return cls.from_counts(
            value_counts(train_df, numeric, categorical), numeric, categorical
        )

    @staticmethod
    def from_counts(
        counts_df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> "Imputer":
        """Build an imputer from training `value_counts`, collecting only a small number of rows."""
        counts = _collect_counts(counts_df, len(numeric), all_levels=False)
        medians = {name: _median(counts[name]) for name in numeric}
        return Imputer(medians, {name: _mode(counts[name]) for name in categorical})

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute null and non-finite values. Numeric columns are cast to double."""
        numeric_exprs = {
            name: coalesce(finite_or_null(name).cast("double"), lit(median))
            for name, median in self.medians.items()
        }
        categorical_exprs = {
            name: coalesce(name, lit(mode)) for name, mode in self.modes.items()
        }
        return df.withColumns(numeric_exprs | categorical_exprs)


@dataclass(frozen=True)
class Preprocessor(Imputer):
    """An imputer that also stores every training level verbatim, sorted by code point."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str] = NUMERIC_COLUMNS,
        categorical: Sequence[str] = CATEGORICAL_COLUMNS,
    ) -> "Preprocessor":
        counts_df = value_counts(train_df, numeric, categorical)
        counts = _collect_counts(counts_df, len(numeric), all_levels=True)
        return cls(
            medians={name: _median(counts[name]) for name in numeric},
            modes={name: _mode(counts[name]) for name in categorical},
            levels={name: sorted(counts[name]) for name in categorical},
        )

    @property
    def features(self) -> list[Feature]:
        """The numeric features followed by one indicator per level, with none dropped or scaled."""
        indicators = [
            Feature(c, level) for c, levels in self.levels.items() for level in levels
        ]
        return [*(Feature(name) for name in self.medians), *indicators]

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def complete_features(self) -> list[Feature]:
        """The features usable for training: those with no missing values after imputation."""
        return [f for f in self.features if self.medians.get(f.column, 0.0) is not None]

    def entries(self) -> Column:
        """Encode an imputed row as one sparse (feature_index, feature_value) entry per column.

        The index is null for levels not seen in training.
        """
        pairs = [
            (str(index), quote_identifier(name))
            for index, name in enumerate(self.medians)
        ]
        offset = len(pairs) - 1
        for name, levels in self.levels.items():
            pairs.append((f"{offset} + nullifzero({self._position_sql(name)})", "1D"))
            offset += len(levels)
        entries = (
            f"struct({i} AS feature_index, {v} AS feature_value)" for i, v in pairs
        )
        return expr(f"array({', '.join(entries)})")

    def indicator_names(self) -> Column:
        """Return an imputed row's indicator name per categorical column; null for unseen levels."""
        name_exprs = [
            f"get({string_array_sql(Feature(name, level).name for level in levels)}, "
            f"{self._position_sql(name)} - 1)"
            for name, levels in self.levels.items()
        ]
        return expr(f"array({', '.join(name_exprs)})")

    def _position_sql(self, name: str) -> str:
        """Build SQL for the value's 1-based position in the column's levels, or 0 if unseen."""
        return f"int(array_position({string_array_sql(self.levels[name])}, {quote_identifier(name)}))"

    def save(self, folder: Folder) -> None:
        (folder / "preprocessor.json").write_document(asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> "Preprocessor":
        return cls(**(folder / "preprocessor.json").read_document("saved preprocessor"))


def _collect_counts(
    counts_df: DataFrame, num_numeric: int, all_levels: bool
) -> dict[str, dict]:
    """Collect value counts to the driver as {column: {value: count}}.

    Months, prices and levels usually have low cardinality. Otherwise, each column is first reduced
    on the cluster to its median or, unless `all_levels` is set, its mode.
    """
    rows = collect_if_small(counts_df)
    if rows is None:
        counts_df = materialise(counts_df)
        group_cols = ["source_column"]
        numeric_df = counts_df.where(isnull("level")).withColumnRenamed(
            "number", "value"
        )
        medians_df = compute_percentiles_from_counts(
            numeric_df, [MEDIAN], group_cols
        ).select(*group_cols, get("percentiles", 0).alias("number"))
        levels_df = counts_df.where(isnotnull("level"))
        if not all_levels:
            mode = min_by("level", struct(-col("rows"), "level"))
            levels_df = levels_df.groupBy(*group_cols).agg(
                mode.alias("level"), F.max("rows").alias("rows")
            )
        reduced_df = levels_df.unionByName(medians_df, allowMissingColumns=True).fillna(
            {"rows": 1}
        )
        rows = collect_if_small(reduced_df, MAX_LEVELS + num_numeric)
    if rows is None or (
        all_levels and sum(row.level is not None for row in rows) > MAX_LEVELS
    ):
        raise InvalidDataError(
            f"more than {MAX_LEVELS:,} levels need the sparse encoder"
        )

    counts = defaultdict(dict)
    for row in rows:
        counts[row.source_column][
            row.number if row.level is None else row.level
        ] = row.rows
    return counts


def _mode(counts: dict[str, int]) -> str | None:
    return max(sorted(counts), key=counts.get, default=None)


def _median(counts: dict[float, int]) -> float | None:
    if not counts:
        return None
    values = sorted(counts)
    cum_counts = list(accumulate(counts[value] for value in values))
    lower, upper = (
        values[bisect_right(cum_counts, (cum_counts[-1] - offset) // 2)]
        for offset in (1, 0)
    )
    return lower / 2 + upper / 2
