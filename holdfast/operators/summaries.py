"""Size-checked collect, broadcast and join helpers for summary tables that are usually small."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.errors import InvalidDataError
from holdfast.operators.reshaping import get_unused_column_name
from holdfast.operators.skew import spread_join

# Maximum number of summary rows to collect or broadcast.
FEW_ROWS = 50_000


def collect_if_small(summary: DataFrame, limit: int | None = None) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are more than `limit`."""
    limit = FEW_ROWS if limit is None else limit
    rows = summary.take(limit + 1)
    return rows if len(rows) <= limit else None


def collect_parameters(summary: DataFrame, description: str, limit: int) -> list[Row]:
    """Collect rows to use as model parameters; raise InvalidDataError if they exceed `limit`."""
    rows = collect_if_small(summary, limit)
    if rows is None:
        raise InvalidDataError(f"a model cannot hold more than {limit:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Row | Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, needing no Python task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row.asDict(recursive=True) if isinstance(row, Row) else row for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Mark the summary for broadcast if it has at most `FEW_ROWS` rows.

    A larger one falls back to a shuffle join, where adaptive query execution handles skew.
    """
    rows = collect_if_small(summary)
    if rows is None:
        return summary
    return broadcast(create_local_dataframe(summary.sparkSession, rows, summary.schema))


def join_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join a summary with one row per group, using null-safe equality on the join keys.

    A small summary is broadcast. For a larger one, the hot keys are salted.
    """
    if not by:
        row = summary.first()
        return df.withColumns(
            {
                f.name: lit(row[f.name] if row else None).cast(f.dataType)
                for f in summary.schema
            }
        )
    if (rows := collect_if_small(summary)) is None:
        return _skew_join_summary(df, summary, by)
    return _broadcast_join_summary(
        df, create_local_dataframe(df.sparkSession, rows, summary.schema), by
    )


def join_summary_with_max_size(
    df: DataFrame, summary: DataFrame, by: Sequence[str], size: str
) -> tuple[DataFrame, int | None]:
    """Like `join_summary`, but also return the max of column `size` (None if too many groups)."""
    rows = collect_if_small(summary)
    if rows is None:
        return _skew_join_summary(df, summary, by), None
    local_summary = create_local_dataframe(df.sparkSession, rows, summary.schema)
    joined = (
        _broadcast_join_summary(df, local_summary, by)
        if by
        else join_summary(df, local_summary)
    )
    return joined, max((row[size] for row in rows), default=0)


def _broadcast_join_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    key_aliases = {key: f"_summary_{key}" for key in by}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    broadcast_summary = broadcast(summary.withColumnsRenamed(key_aliases))
    return df.join(broadcast_summary, join_conditions, "left").drop(
        *key_aliases.values()
    )


def _skew_join_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    # Wrap the keys in a struct to make the join null-safe.
    key_col = get_unused_column_name(df, "group")
    key_struct = struct(*by)
    lookup = summary.withColumn(key_col, key_struct).drop(*by)
    return spread_join(
        df.withColumn(key_col, key_struct), lookup, [key_col], "left"
    ).drop(key_col)
