"""Path handling, readers and writers for any Hadoop-compatible file system."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.errors import MissingInputError

# RFC 4180 CSV with a header row, preserving whitespace, backslashes and line breaks in values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (one task per file), so cap their size.
_CSV_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Folder:
    """A file or directory path; `folder / "name"` returns a child path.

    Writers never overwrite. DataFrame writers return a DataFrame backed by the written files, so
    downstream steps avoid recomputation. `by` lists the partition columns.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        if name in ("", ".", "..") or any(char in name for char in "/\\:*?[]{}"):
            raise ValueError(f"{name!r} is not a plain name inside {self.path}")
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def locate(self):
        """Return the Hadoop `FileSystem` and `Path` for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def address(self) -> str:
        """Return the fully qualified URI, which resolves identically for every node and catalog."""
        fs, path = self.locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self.locate()
        return fs.exists(path)

    def holds(self, name: str) -> bool:
        """Return whether this is a directory containing `name`.

        The directory check comes first because some file systems raise on a path under a file.
        """
        fs, path = self.locate()
        return fs.isDirectory(path) and (self / name).exists()

    def require(self, description: str) -> "Folder":
        """Return self if the path exists, or raise `MissingInputError` with `description`."""
        if not self.exists():
            raise MissingInputError(f"{description} is missing: {self.path}")
        return self

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        fs, path = self.locate()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, data: bytes) -> None:
        fs, path = self.locate()
        stream = fs.create(path, False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def read_text(self) -> str:
        fs, path = self.locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_document(self, document: object) -> None:
        """Write a small object, such as settings or model parameters, as a single JSON file."""
        self.write_text(json.dumps(document, indent=2))

    def read_document(self, description: str):
        return json.loads(self.require(description).read_text())

    def write_table(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Write `df` as Parquet."""
        df.write.partitionBy(*by).parquet(self.path)
        return _restore_partition_columns(
            self.spark.read.schema(df.schema).parquet(self.path), df, by
        )

    def read_table(self, description: str) -> DataFrame:
        return self.spark.read.parquet(self.require(description).path)

    def write_json(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Write `df` as JSON Lines."""
        df.write.partitionBy(*by).json(self.path, ignoreNullFields=False)
        return _restore_partition_columns(self.read_json(df.schema), df, by)

    def read_json(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.json(self.path, schema, mode="FAILFAST")

    def write_csv(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Write `df` as CSV with a header row."""
        writer = df.write.options(maxRecordsPerFile=_CSV_ROWS_PER_FILE, **_CSV_DIALECT)
        writer.partitionBy(*by).csv(self.path)
        return _restore_partition_columns(self.read_csv(df.schema), df, by)

    def read_csv(self, schema: StructType | str) -> DataFrame:
        # Use a null sentinel that matches no field, so empty strings stay distinct from nulls.
        reader = self.spark.read.options(
            multiLine=True, nullValue=uuid4().hex, **_CSV_DIALECT
        )
        return reader.csv(self.path, schema, mode="FAILFAST")


def _restore_partition_columns(
    reloaded: DataFrame, original: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Restore column order and empty partition values after a partitioned write.

    Spark moves partition columns to the end and reads empty partition values as null.
    """
    return reloaded.fillna("", list(by)).select(original.columns) if by else reloaded
