"""Atomic, versioned output: a rerun replaces what readers see, and a failed run changes nothing.

Each run writes a new numbered folder, then an empty commit marker of the same name in `_published`.
Readers use the highest-numbered marker. Nothing is renamed, so commits are also atomic on object
stores, and earlier versions are never deleted, so readers of an older version are unaffected.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import MissingInputError
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import resolve_output_folder

_COMMIT_MARKER_DIR = "_published"


@dataclass(frozen=True)
class VersionStore:
    """The published versions under one output folder. Assumes a single writer at a time.

    The folder listing is cached so that micro-batches do not slow down as versions accumulate.
    """

    root: Folder

    @cached_property
    def _names(self) -> list[str]:
        return (self.root / _COMMIT_MARKER_DIR).names()

    def all(self) -> list[Folder]:
        """Return all published versions, oldest first."""
        return [self.root / name for name in self._names]

    def newest_first(self) -> Iterator[Folder]:
        return (self.root / name for name in reversed(self._names))

    def latest(self, description: str = "published output") -> Folder:
        """Return the latest version, or raise an error naming `description` if there is none."""
        if not self._names:
            raise MissingInputError(
                f"{description} is missing: nothing is published in {self.root.path}"
            )
        return self.root / self._names[-1]

    def appended(self, name: str) -> DataFrame:
        """Read the append-only table `name` across all published versions."""
        self.latest(f"table {name}")
        return self.root.spark.read.parquet(
            *((version / name).path for version in self.all())
        )

    def next_number(self) -> int:
        return int(self._names[-1].split("-")[1]) + 1 if self._names else 0

    @contextmanager
    def publish(self, version_number: int | None = None) -> Iterator[Folder]:
        """Yield a staging folder that is committed on success and deleted on failure."""
        version_number = (
            self.next_number() if version_number is None else version_number
        )
        name = f"version-{version_number:010d}-{uuid4().hex[:12]}"
        staging_dir = self.root / name
        published_names = self._names
        fs, path = staging_dir.locate()
        fs.mkdirs(path)
        try:
            yield staging_dir
        except BaseException:
            fs.delete(path, True)
            raise
        (self.root / _COMMIT_MARKER_DIR / name).write_text("")
        published_names.append(name)


def publish(spark: SparkSession, output: str | None) -> AbstractContextManager[Folder]:
    """Return a context manager that stages and commits the next version of `output`."""
    return VersionStore(resolve_output_folder(spark, output)).publish()


def latest(
    spark: SparkSession, output: str, description: str = "published output"
) -> Folder:
    """Return the latest published version of `output`."""
    return VersionStore(Folder(spark, output)).latest(description)
