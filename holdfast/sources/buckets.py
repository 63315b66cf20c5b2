"""Tables hash-bucketed by a key column.

Tables with the same bucket key and bucket count can be joined or grouped on that key without a
shuffle. Lookups read only the buckets containing their keys. Spark gets bucket metadata only from
a catalog, so the bucket spec is saved in a sidecar file and the table is registered temporarily
while it is written or opened. No persistent metastore is required.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, regexp_extract

from holdfast.functions.sql import quote_identifier
from holdfast.operators.summaries import collect_if_small
from holdfast.sources.folders import Folder

# Maximum number of keys to push down to the Parquet reader, which skips non-matching pages.
FEW_KEYS = 1_000

_METADATA_FILE = "_buckets.json"
# Spark appends the bucket ID to each file name, before the extensions.
_BUCKET_ID_PATTERN = r"_(\d+)\.[^_]*$"


@dataclass(frozen=True)
class BucketedTable:
    """A folder of standard Parquet files, one per bucket, each sorted by `key`."""

    folder: Folder
    key: str
    buckets: int
    schema: str

    @classmethod
    def write(
        cls, folder: Folder, rows: DataFrame, key: str, buckets: int | None = None
    ) -> "BucketedTable":
        """Write `rows` to a new folder, with one bucket per shuffle partition by default."""
        if buckets is None:
            buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if buckets < 1:
            raise ValueError("a table needs a bucket or more")
        # Creating the table would overwrite any existing data at its location.
        if folder.exists():
            raise FileExistsError(folder.path)
        metadata = {
            "key": key,
            "buckets": buckets,
            "schema": rows.schema.toNullable().toDDL(),
        }
        writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        with _temp_table_name(rows.sparkSession) as name:
            writer.saveAsTable(name, "parquet", path=folder.address())
        (folder / _METADATA_FILE).write_document(metadata)
        return cls(folder, **metadata)

    @classmethod
    def find(cls, folder: Folder) -> "BucketedTable | None":
        """Load the table in `folder`, or return None if it has no bucket metadata."""
        if not folder.holds(_METADATA_FILE):
            return None
        return cls(folder, **(folder / _METADATA_FILE).read_document("bucket layout"))

    @cached_property
    def rows(self) -> DataFrame:
        """The full table as a DataFrame whose bucketing is visible to the query planner."""
        spark = self.folder.spark
        key = quote_identifier(self.key)
        location = self.folder.address().replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as name:
            spark.sql(f"""
                CREATE TABLE {name} ({self.schema}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS
                LOCATION '{location}'""")
            return spark.table(name)

    def matching(self, lookup: "WantedKeys") -> DataFrame:
        """Return rows matching the lookup keys, with bucket pruning and no shuffle of the table."""
        bucket_id = regexp_extract("_metadata.file_name", _BUCKET_ID_PATTERN, 1).cast(
            "int"
        )
        pruned = self.rows.where(bucket_id.isin(lookup.buckets(self.buckets)))
        if lookup.few is not None:
            return pruned.where(col(self.key).isin(lookup.few))
        keys = lookup.keys.toDF(self.key).repartition(self.buckets, self.key)
        return pruned.join(keys, self.key, "left_semi").select(self.rows.columns)


class WantedKeys:
    """Distinct lookup keys from a single-column DataFrame, reusable across tables."""

    def __init__(self, keys: DataFrame):
        self.keys = keys.toDF("key").distinct()
        self._hashed = collect_if_small(self.keys.select("key", _key_hash()), FEW_KEYS)
        self._buckets: dict[int, list[int]] = {}

    @property
    def few(self) -> list | None:
        """The collected keys, or None if there are more than `FEW_KEYS`."""
        return None if self._hashed is None else [key for key, _ in self._hashed]

    def buckets(self, count: int) -> list[int]:
        """Return the sorted bucket IDs for these keys in a table with `count` buckets."""
        if self._hashed is not None:
            return sorted({key_hash % count for _, key_hash in self._hashed})
        if count not in self._buckets:
            bucket_rows = (
                self.keys.select(pmod(_key_hash(), count)).distinct().collect()
            )
            self._buckets[count] = sorted(bucket_id for (bucket_id,) in bucket_rows)
        return self._buckets[count]


def _key_hash() -> Column:
    return F.hash("key")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    name = f"holdfast_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
