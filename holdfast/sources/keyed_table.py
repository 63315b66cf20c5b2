"""A merge-on-read table that supports upserts without a full rewrite each time."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from holdfast.sources.buckets import BucketedTable, WantedKeys
from holdfast.sources.folders import Folder
from holdfast.sources.versions import VersionStore


@dataclass(frozen=True)
class KeyedTable:
    """A table whose versions hold a full `snapshot` or one batch of `changes`, merged on read.

    Attributes:
        combine: Merges rows into one per key. Must be commutative, associative and idempotent,
            so that late and retried batches are safe.
        snapshot_every: Number of versions after which changes are compacted into a new snapshot.
        bucket_by: Optional column to bucket by for key lookups.
    """

    versions: VersionStore
    combine: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 10
    bucket_by: str | None = None

    def stored_rows(self) -> DataFrame | None:
        """Return the latest snapshot and later changes, unmerged, or None if no version exists."""
        parts = self._parts()
        return self._all_of(parts) if parts else None

    def stored_rows_like(self, df: DataFrame) -> DataFrame:
        """Return the `stored_rows` that match `df` on `bucket_by`, using bucket pruning."""
        self.versions.latest("stored table")
        lookup = WantedKeys(df.select(self.bucket_by))

        def read_matching_rows(part: Folder) -> DataFrame:
            if bucketed := BucketedTable.find(part):
                return bucketed.matching(lookup)
            keys = lookup.keys.toDF(self.bucket_by)
            return self._all_of([part]).join(keys, self.bucket_by, "left_semi")

        return reduce(DataFrame.unionByName, map(read_matching_rows, self._parts()))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        self.versions.latest("stored table")
        parts = self._parts()
        return (
            self._all_of(parts)
            if len(parts) == 1
            else self.combine(self._all_of(parts))
        )

    def upsert(self, staging_folder: Folder, df: DataFrame) -> DataFrame | None:
        """Write `df` to a staged version. Return the new snapshot if one is written, else None."""
        parts = self._parts()
        if 0 < len(parts) < self.snapshot_every:
            self._write(staging_folder / "changes", df)
            return None
        if parts:
            df = df.unionByName(self._all_of(parts))
        return self._write(staging_folder / "snapshot", df)

    def _write(self, part: Folder, df: DataFrame) -> DataFrame:
        if self.bucket_by:
            return BucketedTable.write(part, self.combine(df), self.bucket_by).rows
        return part.write_table(self.combine(df))

    def _all_of(self, parts: list[Folder]) -> DataFrame:
        return self.versions.root.spark.read.parquet(*(part.path for part in parts))

    def _parts(self) -> list[Folder]:
        parts = []
        for version in self.versions.newest_first():
            if (version / "snapshot").exists():
                return [*parts, version / "snapshot"]
            parts.append(version / "changes")
        return parts
