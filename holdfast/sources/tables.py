"""Access to input tables, each stored as a Parquet file or folder named `<name>.parquet`."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import first, struct
from pyspark.sql.types import NumericType

from holdfast.errors import MissingInputError
from holdfast.sources.buckets import BucketedTable
from holdfast.sources.folders import Folder
from holdfast.sources.headed_csv import HeadedCsv
from holdfast.sources.schemas import TABLE_SCHEMAS


class TableCatalog:
    """Catalog of the tables in a data folder. Names are validated to prevent path traversal."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Folder(spark, str(data_dir))
        self._opened: dict[str, DataFrame] = {}
        self._exports: dict[str, HeadedCsv] = {}

    def has(self, name: str) -> bool:
        return self._place(name).exists()

    def raw(self, name: str) -> DataFrame:
        """Read all rows, including duplicates from retries, using bucket metadata if present."""
        if name not in self._opened:
            bucketed = BucketedTable.find(location := self._place(name))
            self._opened[name] = (
                bucketed.rows if bucketed else location.read_table(f"table {name}")
            )
        return self._opened[name]

    def distinct(
        self, name: str, *columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        """Return the key and `columns`, deduplicated and partitioned by key for downstream joins.

        The filter and projection are pushed down to the scan. Numeric columns use hash aggregation.
        Strings require sort aggregation, where packing the columns into a struct is twice as fast
        as `dropDuplicates`.
        """
        key = TABLE_SCHEMAS[name].key
        df = self.raw(name) if where is None else self.raw(name).where(where)
        if not columns:
            return df.select(key).distinct()
        projected = df.select(key, *columns)
        if all(
            isinstance(field.dataType, NumericType) for field in projected.schema[1:]
        ):
            return projected.groupBy(key).agg(
                *(first(c).alias(c) for c in projected.columns[1:])
            )
        return (
            df.groupBy(key)
            .agg(first(struct(*columns)).alias("row"))
            .select(key, "row.*")
        )

    def declared(self, name: str) -> DataFrame:
        """Read the table with its declared schema. Columns missing from a file are null."""
        path = self._place(name).require(f"table {name}").path
        return self.spark.read.schema(TABLE_SCHEMAS[name].schema).parquet(path)

    def lines(self, source: str = "subscriber_lines") -> DataFrame:
        """Read raw CSV lines, including duplicates, from a lines table or a `.csv` export."""
        return (
            self.export(source).lines() if source.endswith(".csv") else self.raw(source)
        )

    def export(self, name: str) -> HeadedCsv:
        """Open the named CSV export: a file with a header row, or a folder of such files."""
        if name not in self._exports:
            self._exports[name] = HeadedCsv.open(
                (self._folder / name).require(f"file {name}")
            )
        return self._exports[name]

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a streaming file source with its declared schema."""
        path = self._place(name).require(f"table {name}").path
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name].schema)
        # Use a glob so the source can be either a folder or a single file.
        pattern = path.removesuffix("parquet") + "{parquet}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    def require(self, required_columns: Mapping[str, Iterable[str]]) -> None:
        """Raise one error listing all missing tables and columns and numeric type mismatches."""
        missing = []
        for name, columns in required_columns.items():
            if not self.has(name):
                missing.append(f"table {name}")
                continue
            actual_types = {
                field.name: field.dataType for field in self.raw(name).schema
            }
            for column in columns:
                expects_numeric = TABLE_SCHEMAS[name].columns.get(column) in (
                    "int",
                    "bigint",
                    "double",
                )
                if column not in actual_types:
                    missing.append(f"column {name}.{column}")
                elif expects_numeric and not isinstance(
                    actual_types[column], NumericType
                ):
                    missing.append(f"numeric column {name}.{column}")
        if missing:
            raise MissingInputError(
                f"missing from {self._folder.path}: {', '.join(missing)}"
            )

    def _place(self, name: str) -> Folder:
        return self._folder / f"{name}.parquet"
