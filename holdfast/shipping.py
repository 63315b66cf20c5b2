"""Distribute the package to executors that do not have it installed.

Otherwise, the code is pickled by value with each task. That works on any cluster, but a model
that takes thousands of passes serialises and deserialises the same classes on every pass.
"""

import io
import sys
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from uuid import uuid4
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from holdfast.sources.scratch import get_shared_folder


def distribute_package(spark: SparkSession) -> None:
    """Zip the running package's source and make it importable on current and future executors.

    The archive is written to the shared folder. Pickling by value is disabled for the package
    process-wide, so every later session in this process needs the archive too.
    """
    archive = io.BytesIO()
    with ZipFile(archive, "w", ZIP_DEFLATED) as zip_file:
        for name, source in _iter_source_files(files(__package__), __package__):
            zip_file.writestr(name, source)
    archive_location = get_shared_folder(spark) / f"{__package__}-{uuid4().hex}.zip"
    archive_location.write_bytes(archive.getvalue())
    spark.sparkContext.addPyFile(archive_location.address())
    if __package__ in cloudpickle.list_registry_pickle_by_value():
        cloudpickle.unregister_pickle_by_value(sys.modules[__package__])


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
