"""Sparse one-hot encoding for categorical columns of any cardinality.

The vocabulary stays in a distributed table, which is joined to the rows to look up feature indices.
Columns with small vocabularies share one broadcast. Each remaining column uses a shuffle join with
salting for hot keys.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    broadcast,
    col,
    concat,
    concat_ws,
    isnotnull,
    length,
    lit,
    octet_length,
)

from holdfast.functions.vectors import sparse_vector
from holdfast.models.preprocessor import Imputer, value_counts
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.reshaping import get_unused_column_name
from holdfast.operators.skew import find_hot_keys, spread_join
from holdfast.operators.summaries import create_local_dataframe
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import materialise, materialise_with_count

# Maximum size of the broadcast vocabulary, and the per-level overhead on top of its string bytes.
BROADCAST_BYTES = 16 << 20
_BYTES_PER_LEVEL = 64


@dataclass(frozen=True)
class SparseEncoder:
    """A fitted imputer and vocabulary. Vectors hold numeric features, then one-hot indicators.

    Attributes:
        levels: The `feature_index` of each `source_column` and exact `level`, in code-point order.
        level_bytes: The estimated broadcast size of each categorical column's levels.
        size: The number of features.
    """

    imputer: Imputer
    levels: DataFrame
    level_bytes: dict[str, int]
    size: int

    @classmethod
    def fit(
        cls, train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> "SparseEncoder":
        """Fit the encoder in one pass over `train`. Categorical values are cast to strings."""
        if (
            len({*numeric, *categorical}) != len(numeric) + len(categorical)
            or not categorical
        ):
            raise ValueError(
                "name each column once, and at least one categorical column"
            )
        train = _cast_to_string(train, categorical)
        counts, num_values = materialise_with_count(
            value_counts(train, numeric, categorical)
        )
        imputer = Imputer.from_counts(counts, numeric, categorical)

        column_position = array_position(lit(list(categorical)), col("source_column"))
        observed_levels = counts.where(isnotnull("level")).withColumn(
            "field", column_position
        )
        index = (
            (col("place") + len(_get_imputable_numeric_columns(imputer)) - 1)
            .cast("int")
            .alias("feature_index")
        )
        ranked = with_running_totals(
            observed_levels, ["field", "level"], largest_group=num_values
        )
        levels = materialise(ranked.select(index, "source_column", "level"))

        estimated_bytes = F.sum(octet_length("level") + _BYTES_PER_LEVEL)
        column_stats = (
            levels.groupBy("source_column").agg(F.count("*"), estimated_bytes).collect()
        )
        level_bytes = dict.fromkeys(categorical, 0) | {
            name: num_bytes for name, _, num_bytes in column_stats
        }
        size = len(_get_imputable_numeric_columns(imputer)) + sum(
            count for _, count, _ in column_stats
        )
        return cls(imputer, levels, level_bytes, size)

    def features(self) -> DataFrame:
        """Return each `feature` name with its `feature_index`, `source_column` and any `level`."""
        indexed_columns = enumerate(_get_imputable_numeric_columns(self.imputer))
        rows = [
            {"feature_index": index, "source_column": name}
            for index, name in indexed_columns
        ]
        numeric = create_local_dataframe(
            self.levels.sparkSession, rows, self.levels.schema.toNullable()
        )
        name = concat_ws("_", "source_column", "level")
        return numeric.union(self.levels).withColumn("feature", name)

    def encode(self, df: DataFrame, name: str = "features") -> DataFrame:
        """Impute missing values, then add the vector column `name` and an `unseen_levels` count.

        Levels not seen in training set no indicator. `df` is scanned once more for each column
        whose vocabulary is too large to broadcast.
        """
        joined = imputed = self.imputer.fill(_cast_to_string(df, self.level_bytes))
        columns_by_size = sorted(self.level_bytes, key=self.level_bytes.get)
        cumulative_bytes = list(accumulate(map(self.level_bytes.get, columns_by_size)))
        broadcast_columns = columns_by_size[
            : bisect_right(cumulative_bytes, BROADCAST_BYTES)
        ]
        temp_column = get_unused_column_name(df, "key")
        index_columns = []
        for i, column in enumerate(self.level_bytes):
            index_columns.append(get_unused_column_name(df, f"index{i}"))
            join_key = _build_lookup_key(lit(column), col(column))
            lookup = self._lookup(
                broadcast_columns if column in broadcast_columns else [column]
            ).toDF(temp_column, index_columns[-1])
            if column in broadcast_columns:
                joined = joined.withColumn(temp_column, join_key).join(
                    broadcast(lookup), temp_column, "left"
                )
            else:
                hot_keys = find_hot_keys(
                    imputed.select(join_key.alias(temp_column)), [temp_column]
                )
                joined = spread_join(
                    joined.withColumn(temp_column, join_key),
                    lookup,
                    [temp_column],
                    "left",
                    hot_keys,
                )

        numeric_columns = _get_imputable_numeric_columns(self.imputer)
        level_indices = col(temp_column)
        indices = concat(
            lit(list(range(len(numeric_columns)))).cast("array<int>"), level_indices
        )
        ones = array_repeat(lit(1.0), F.size(level_indices))
        values = concat(array(*numeric_columns).cast("array<double>"), ones)
        output_columns = {
            name: sparse_vector(self.size, indices, values),
            "unseen_levels": len(index_columns) - F.size(level_indices),
        }
        joined = joined.select(
            *df.columns, array_compact(array(*index_columns)).alias(temp_column)
        )
        return joined.withColumns(output_columns).drop(temp_column)

    def _lookup(self, columns: Sequence[str]) -> DataFrame:
        column_levels = self.levels.where(col("source_column").isin(columns))
        return column_levels.select(
            _build_lookup_key(col("source_column"), col("level")), "feature_index"
        )

    def save(self, folder: Folder) -> None:
        (folder / "levels").write_table(self.levels)
        sizes = {"level_bytes": self.level_bytes, "size": self.size}
        (folder / "encoder.json").write_document(
            {"imputer": asdict(self.imputer)} | sizes
        )

    @classmethod
    def load(cls, folder: Folder) -> "SparseEncoder":
        metadata = (folder / "encoder.json").read_document("saved encoder")
        levels = (folder / "levels").read_table("saved levels")
        return cls(
            Imputer(**metadata["imputer"]),
            levels,
            metadata["level_bytes"],
            metadata["size"],
        )


def _get_imputable_numeric_columns(imputer: Imputer) -> list[str]:
    """Return numeric columns with a median. Columns with no training values are not features."""
    return [name for name, median in imputer.medians.items() if median is not None]


def _cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: col(name).cast("string") for name in columns})


def _build_lookup_key(column: Column, level: Column) -> Column:
    """Combine column name and level into one join key so that columns can share a broadcast."""
    return concat(length(column).cast("string"), lit(":"), column, level)
