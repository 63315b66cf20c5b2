"""Read subscriber CSV files, resolving columns by each file's header.

A single scan extracts each file's header, detects multiline records and computes checksums for the
content hash. Files with the same layout are then read together. Spark's CSV reader uses one task
per multiline file, so those large enough to split are read with `wrapped_csv` instead.
"""

import csv
import hashlib
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nanvl,
    octet_length,
    replace,
    shiftleft,
    size,
    when,
    xxhash64,
)

from holdfast.errors import InvalidDataError, MissingInputError
from holdfast.functions.numeric import or_zero
from holdfast.sources.folders import Folder
from holdfast.sources.schemas import SUBSCRIBER_FIELDS
from holdfast.sources.wrapped_csv import read_records

# Bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33
# Reassembled records lose their order, so they get IDs above those of records read in order.
_FIRST_SPLIT_ID = 1 << 62
_RECORD_BITS = 40


class CsvLayout(NamedTuple):
    """A file's header, whether it has multiline records, and if so whether it is read in splits."""

    header: str
    wraps: bool
    in_splits: bool


@dataclass(frozen=True)
class HeadedCsv:
    """An RFC 4180 CSV file with a header row, or a folder of such files.

    Attributes:
        layouts: File paths grouped by layout.
        content_hash: Hash of the file contents, independent of names, timestamps and input splits.
    """

    place: Folder
    layouts: dict[CsvLayout, list[str]]
    content_hash: str

    @classmethod
    def open(cls, location: Folder) -> "HeadedCsv":
        """Scan the files, raising if the input is missing or a header lacks a subscriber field."""
        layouts, fingerprints = defaultdict(list), []
        for file in sorted(_summarise_files(location.require("CSV input")).collect()):
            fingerprints.append((file.size, file.lines, int(file.weighted)))
            if file.header:
                _parse_header(file.header, file.path)
                layout = CsvLayout(
                    file.header, file.wraps, file.wraps and file.splits > 1
                )
                layouts[layout].append(file.path)
        digest = hashlib.sha256(repr(sorted(fingerprints)).encode())
        return cls(location, dict(layouts), digest.hexdigest())

    def records(self) -> DataFrame:
        """Return typed subscriber records. Empty strings and invalid numbers become null."""
        typed_columns = {
            name: col(name).try_cast(dtype) for name, dtype in SUBSCRIBER_FIELDS.items()
        }
        typed_columns["monthly_charges"] = nanvl(
            typed_columns["monthly_charges"], lit(None)
        )
        return self._fields().select(
            [column.alias(name) for name, column in typed_columns.items()]
        )

    def lines(self) -> DataFrame:
        """Return the records as raw CSV lines, with fields in `SUBSCRIBER_FIELDS` order.

        A record whose field count differs from its header's is quoted as a single field, so it is
        treated as malformed downstream.
        """
        record = concat_ws(
            ",", *(_quote_csv_field(col(name)) for name in SUBSCRIBER_FIELDS)
        )
        corrupt_record = when(isnotnull("misfit"), _quote_csv_field(col("misfit")))
        return self._fields().select(
            coalesce("line_id", monotonically_increasing_id()).alias("line_id"),
            "file_name",
            col("file_time").alias("exported_at"),
            col("file_time").alias("received_at"),
            coalesce(corrupt_record, record).alias("csv_line"),
        )

    def _fields(self) -> DataFrame:
        layouts = self.layouts or {
            CsvLayout(",".join(SUBSCRIBER_FIELDS), False, False): []
        }
        layout_dfs = (
            (
                self._read_in_splits(header, paths)
                if in_splits
                else self._read(header, multiline, paths)
            )
            for (header, multiline, in_splits), paths in layouts.items()
        )
        return reduce(DataFrame.union, layout_dfs)

    def _read_in_splits(self, header: str, paths: list[str]) -> DataFrame:
        positions, num_fields = _parse_header(header, self.place.path)
        path_hashes = array(*(xxhash64(lit(path)) for path in self._split_files()))
        file_index = array_position(path_hashes, col("file"))
        line_id = _FIRST_SPLIT_ID + shiftleft(file_index, _RECORD_BITS) + col("number")
        records = read_records(self.place, paths).where("number > 1")
        return records.select(
            *(
                get("fields", position).alias(name)
                for name, position in positions.items()
            ),
            when(size("fields") != num_fields, col("text")).alias("misfit"),
            "file_name",
            "file_time",
            line_id.alias("line_id"),
        )

    def _split_files(self) -> list[str]:
        return [
            path
            for layout, paths in self.layouts.items()
            if layout.in_splits
            for path in paths
        ]

    def _read(self, header: str, multiline: bool, paths: list[str]) -> DataFrame:
        positions, num_fields = _parse_header(header, self.place.path)
        schema = ", ".join(
            [*(f"field{n} string" for n in range(num_fields)), "misfit string"]
        )
        reader = self.place.spark.read.options(
            header=True,
            escape='"',
            columnNameOfCorruptRecord="misfit",
            columnPruning=False,
        )
        if multiline:
            reader = reader.options(
                multiLine=True, lineSep="\r\n" if header[-1] == "\r" else "\n"
            )
        df = reader.csv(self.place.path, schema).where(
            col("_metadata.file_path").isin(paths)
        )
        return df.select(
            *(
                col(f"field{position}").alias(name)
                for name, position in positions.items()
            ),
            "misfit",
            "_metadata.file_name",
            col("_metadata.file_modification_time").alias("file_time"),
            lit(None).cast("long").alias("line_id"),
        )


def _summarise_files(location: Folder) -> DataFrame:
    """Return one summary row per file. `weighted` is the sum of line hash times line number."""
    file_window = Window.partitionBy("path").orderBy("offset")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    line_offset = or_zero(F.sum("lines").over(preceding_splits)) + 1 - col("first")
    checksum = col("weighted") + line_offset.cast("decimal(15,0)") * col("hashes")
    splits = _summarise_splits(location).withColumn("weighted", checksum)
    return splits.groupBy("path", "size").agg(
        min_by("header", when(isnotnull("header"), col("offset"))).alias("header"),
        F.max("wraps").alias("wraps"),
        count("*").alias("splits"),
        *(F.sum(name).alias(name) for name in ("lines", "weighted")),
    )


def _summarise_splits(location: Folder) -> DataFrame:
    """Return one summary row per input split."""
    line, row_index = col("value"), col("number")
    lines = location.spark.read.text(location.path, lineSep="\n").select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        col("_metadata.file_size").alias("size"),
        (monotonically_increasing_id() % (1 << _ROW_BITS)).alias("number"),
        line,
    )
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    line_hash = xxhash64(line).cast("decimal(20,0)")
    return lines.groupBy("path", "offset", "size").agg(
        min_by(line, when(~line.isin("", "\r"), row_index)).alias("header"),
        F.max((quote_count % 2 == 1) | line.rlike(r"\r(?!\z)")).alias("wraps"),
        count("*").alias("lines"),
        F.min(row_index).alias("first"),
        F.sum(line_hash).alias("hashes"),
        F.sum(line_hash * row_index).alias("weighted"),
    )


def _parse_header(header: str, path: str) -> tuple[dict[str, int], int]:
    """Validate the header and return each subscriber field's index and the total field count."""
    names = next(csv.reader([header]))
    if missing := [name for name in SUBSCRIBER_FIELDS if name not in names]:
        raise MissingInputError(
            f"the header of {path} lacks column {', '.join(missing)}"
        )
    if duplicates := [name for name in SUBSCRIBER_FIELDS if names.count(name) > 1]:
        raise InvalidDataError(
            f"the header of {path} repeats column {', '.join(duplicates)}"
        )
    return {name: names.index(name) for name in SUBSCRIBER_FIELDS}, len(names)


def _quote_csv_field(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return coalesce(when(text.rlike('[",\r\n]'), quoted), text, lit(""))
