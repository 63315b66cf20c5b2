"""Splittable reader for multiline CSV, where quoted fields can contain newlines.

Spark reads such a file in a single task, because a task starting mid-file cannot tell whether it
is inside quotes. However, a given line's final quote state depends only on its initial state, so
each task here tracks both possible initial states through its split. A prefix scan over one row
per split then resolves the actual state and the number of preceding records. Only the lines of
multiline records are shuffled for reassembly.

A quote only opens a quoted field at the start of the field, so the one in `5" disk` is a literal.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from holdfast.functions.text import full_match
from holdfast.operators.summaries import join_summary
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import materialise

# Patterns for quoted content and for a complete field, which may continue after its closing quote.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"[^,]*+|(?!")[^,]*+)'
_UNCLOSED_QUOTE = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}'

# The possible initial states of a split: between records, or inside quotes.
_QUOTE_STATES = ("if_outside", "if_inside")
_SPLIT_KEY = ["file", "offset"]


def read_records(source: Folder, paths: Sequence[str] | None = None) -> DataFrame:
    """Read CSV records from all files in `source`, or only from those in `paths`.

    Each row has `file` (a hash of the path), `file_name`, `file_time`, `number` (1-based within the
    file), `text` and `fields`, with empty fields as null. Blank lines between records are skipped.
    An unclosed quote turns the rest of its file into a single record.
    """
    lines = _read_numbered_lines(source, paths)
    record_key = ["file", "file_name", "file_time", "number"]
    sorted_lines = array_sort(collect_list(struct("offset", "row", "text")))["text"]
    multiline = (
        lines.where("NOT whole").groupBy(record_key).agg(array_join(sorted_lines, "\n"))
    )
    records = lines.where("whole").select(*record_key, "text").union(multiline)
    text = col("text")
    stripped = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return records.withColumn("text", stripped).withColumn("fields", _fields(text))


def _read_numbered_lines(source: Folder, paths: Sequence[str] | None) -> DataFrame:
    """Read lines, adding their record `number` and a `whole` flag for single-line records."""
    text = col("value")
    path = col("_metadata.file_path")
    lines = source.spark.read.text(source.path, lineSep="\n")
    lines = lines if paths is None else lines.where(path.isin(list(paths)))
    has_quote = text.contains('"')
    lines = lines.select(
        xxhash64(path).alias("file"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_modification_time").alias("file_time"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("row"),
        make_valid_utf8(text).alias("text"),
        text.isin("", "\r").alias("blank"),
        (has_quote & full_match(text, _UNCLOSED_QUOTE)).alias("opens"),
        (~has_quote | full_match(concat(lit('"'), text), _UNCLOSED_QUOTE)).alias(
            "stays_open"
        ),
    )
    # Materialise the lines, because a re-read may split the files differently if the cluster changes.
    state_type = "struct<began_inside: boolean, ends_inside: boolean, records: long>"
    schema = ", ".join(
        [lines.schema.toDDL(), *(f"{name} {state_type}" for name in _QUOTE_STATES)]
    )
    lines = materialise(
        lines.mapInArrow(_track_quote_states, schema).drop("opens", "stays_open")
    )

    joined = join_summary(lines, _compute_split_start_states(lines), _SPLIT_KEY)
    state = when(col("starts_inside"), col("if_inside")).otherwise(col("if_outside"))
    return joined.where(state["began_inside"] | ~col("blank")).withColumns(
        {
            "number": col("records_before") + state["records"],
            "whole": ~state["began_inside"] & ~state["ends_inside"],
        }
    )


def _track_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's quote states and its split's running record count, per initial state."""
    current_split = None
    for batch in batches:
        split_keys = np.column_stack([batch[name] for name in _SPLIT_KEY])
        starts = np.flatnonzero(
            np.append(True, (split_keys[1:] != split_keys[:-1]).any(axis=1))
        )
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            if current_split != tuple(split_keys[start]):
                current_split = tuple(split_keys[start])
                running_states = [(False, 0), (True, 0)]
            lines = batch[start:end]
            blank, opens, stays_open = (
                np.array(lines[n]) for n in ("blank", "opens", "stays_open")
            )
            for state_index, (in_quotes, record_count) in enumerate(running_states):
                ends_inside = _scan_quote_transitions(opens, stays_open, in_quotes)
                began_inside = np.append(in_quotes, ends_inside[:-1])
                record_counts = record_count + np.cumsum(~began_inside & ~blank)
                running_states[state_index] = ends_inside[-1], record_counts[-1]
                states = pa.StructArray.from_arrays(
                    [began_inside, ends_inside, record_counts],
                    ["began_inside", "ends_inside", "records"],
                )
                lines = lines.append_column(_QUOTE_STATES[state_index], states)
            yield lines


def _scan_quote_transitions(
    if_outside: np.ndarray, if_inside: np.ndarray, start: bool
) -> np.ndarray:
    """Return the quote state after each transition, given its result for either input state.

    A transition preserves, toggles or sets the state, so the result is the most recently set value
    XOR the parity of the toggles since then.
    """
    parity = np.cumsum(if_outside & ~if_inside) % 2 == 1
    last_set = np.maximum.accumulate(
        np.where(if_outside == if_inside, np.arange(len(parity)), -1)
    )
    return np.where(last_set < 0, start, (if_outside ^ parity)[last_set]) ^ parity


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute whether each split `starts_inside` quotes and the `records_before` it in its file."""

    def scan_splits(splits: pa.Table) -> pa.Table:
        splits = splits.sort_by("offset")
        end_states, counts_by_state = (
            [
                np.array(pc.struct_field(splits[state_col], name))
                for state_col in _QUOTE_STATES
            ]
            for name in ("ends_inside", "records")
        )
        starts_inside = np.append(
            False, _scan_quote_transitions(*end_states, start=False)[:-1]
        )
        counts = np.choose(starts_inside, counts_by_state)
        columns = {
            "starts_inside": starts_inside,
            "records_before": np.cumsum(counts) - counts,
        }
        return pa.table({name: splits[name] for name in _SPLIT_KEY} | columns)

    def get_end_state(state_col: str) -> Column:
        names = ("ends_inside", "records")
        return struct(
            *(max_by(f"{state_col}.{n}", "row").alias(n) for n in names)
        ).alias(state_col)

    splits = lines.groupBy(_SPLIT_KEY).agg(*map(get_end_state, _QUOTE_STATES))
    schema = "file long, offset long, starts_inside boolean, records_before long"
    return splits.groupBy("file").applyInArrow(scan_splits, schema)


def _fields(record: Column) -> Column:
    """Split a record into fields, unquoting well-formed ones and dropping an unterminated one."""

    def unquote(field: Column) -> Column:
        inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(full_match(field, f'"{_QUOTED_TEXT}"'), inner).otherwise(field)

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"))
    parsed_fields = transform(raw_fields, unquote)
    plain_fields = split(record, ",")
    fields = when(record.contains('"'), parsed_fields).otherwise(plain_fields)
    return transform(fields, lambda field: when(field != "", field))
