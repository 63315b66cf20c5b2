"""Span-level deduplication using the compacted de Bruijn graph of a corpus.

Every window of k words is an edge from the vertex of its first k - 1 words to that of its last
k - 1, and every document is a walk. A vertex is a junction if its occurrences differ in the
preceding or following word; the start and end of a text count as words. Between junctions, all
walks that share an edge share the whole path, so a repeated span of any length compacts to one row
per occurrence.

1. Adjacent vertices with the same minimizer form a run (Chikhi et al. 2016). All occurrences of a
   vertex share its minimizer, so a join on runs resolves most of the graph at a sixth of its size:
   a unique run does not repeat, and identical runs repeat without a junction.
2. Where the runs of a minimizer differ, the same join on their vertices finds the junctions.
3. These marks are joined back to the documents to split the walks into maximal non-branching paths,
   without iterative pointer jumping (Minkin et al. 2017).
4. Each path is joined to its source, the first occurrence. A later occurrence is removed only if
   its words have the same SHA-256 digest as the source's.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, struct

from holdfast.llm.arrays import (
    combine,
    coverage_mask,
    expand_counts,
    counts_to_offsets,
    text_chunks,
    text_slices,
    to_binary,
)
from holdfast.llm.columns import document_key, sanitize_text
from holdfast.llm.stages import single_eval_udf, pin_and_release, use_small_batches
from holdfast.llm.words import Words, reduce_windows, window_hashes
from holdfast.operators.reshaping import get_unused_column_name
from holdfast.operators.skew import with_group_summary

_MINIMIZER_WORDS = 8
# Texts are keyed by id plus a short hash, in case rows share an id but have different text.
_TEXT_KEYS = ["key", "version"]
_SEGMENTS_SCHEMA = "key long, version int, mark long, name long, context long"
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start:long,length:long>>"
_LOW_BITS = (1 << 32) - 1


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier.

    An earlier occurrence is in a document with a smaller id, or starts earlier in the same one.
    Windows are matched against the original input, not the text left after removal. Each word is
    removed with its trailing whitespace. Adds `n_words`, `n_removed` and `removed_spans`, whose
    `start` and `length` are measured in input words.

    Texts that are null, empty or shorter than a window are unchanged. Duplicate rows count as one
    document, so none precedes another. Rows that share only an id are ordered by a hash of the
    text, and null ids sort last. Empty input returns no rows, and output columns overwrite existing
    columns of the same name. A long text needs about 25 times its size in memory.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    use_small_batches(docs.sparkSession)
    aliases = {id_column.lower(): "id", text_column.lower(): "text"}
    columns = [
        aliases.get(name.lower(), f"other_{n}") for n, name in enumerate(docs.columns)
    ]
    key_columns = {"key": document_key("id", "text"), "version": F.hash("text")}
    # The joins use the same columns, so path splitting and span removal reuse one shuffle.
    keyed = docs.toDF(*columns).withColumns(key_columns)

    runs = _repeated_segments(
        _minimizer_runs(keyed.select(*_TEXT_KEYS, "text"), window), "runs"
    )
    docs_with_runs = keyed.join(runs, _TEXT_KEYS)
    vertices = _repeated_segments(
        _branching_vertices(docs_with_runs, window), "vertices"
    )
    paths = _non_branching_paths(
        docs_with_runs.join(vertices, _TEXT_KEYS, "left"), window
    )

    occurrence = struct(*_TEXT_KEYS, "mark")
    aggregates = F.min(occurrence).alias("source"), count("*").alias("visits")
    paths = with_group_summary(
        paths, ["digest"], ["key", "mark"], *aggregates, having=col("visits") > 1
    )
    repeats = _group_marks_by_text(paths.where(occurrence != col("source")), "repeats")

    temp_col = get_unused_column_name(docs, "removal")
    removal = _removal_result(sanitize_text("text"), col("repeats"))
    joined = (
        keyed.join(repeats, _TEXT_KEYS, "left")
        .select(*columns, removal)
        .toDF(*docs.columns, temp_col)
    )
    removal = col(temp_col)
    output_columns = {
        text_column: coalesce(removal["text"], text_column),
        "n_words": removal["n_words"],
        "n_removed": removal["n_removed"],
        "removed_spans": removal["spans"],
    }
    return joined.withColumns(output_columns).drop(temp_col)


class _Marks(NamedTuple):
    """Segments of the texts in a batch. Each is packed into one long to reduce shuffle size."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray | int
    forks: np.ndarray | bool = False

    @classmethod
    def of(cls, mark_lists: pa.Array) -> "_Marks":
        counts = pc.list_value_length(mark_lists).fill_null(0).to_numpy()
        marks = mark_lists.flatten().to_numpy()
        return cls(
            expand_counts(counts)[0],
            marks >> 32,
            (marks & _LOW_BITS) >> 1,
            marks & 1 == 1,
        )

    def where(self, mask: np.ndarray) -> "_Marks":
        return _Marks(*(column[mask] for column in self))

    def rows(self, chunk: pa.RecordBatch, **extra_columns) -> pa.RecordBatch:
        keys = {name: chunk[name].take(self.text) for name in _TEXT_KEYS}
        return pa.record_batch(
            keys | {"mark": self.start << 32 | self.length << 1} | extra_columns
        )


class _Walks:
    """Vertex occurrences in a batch of texts, indexed consecutively. Used on executors."""

    def __init__(self, texts: pa.Array, window: int):
        self.words = Words.of(texts)
        self.width = window - 1
        counts = np.where(
            self.words.counts >= window, self.words.counts - self.width + 1, 0
        )
        self.offsets = counts_to_offsets(counts)
        self.text, self.place = expand_counts(counts)
        self.first_word = self.words.offsets[self.text] + self.place
        self.goes_on = self.place < counts[self.text] - 1

    def vertices(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each occurrence's vertex hash, and a context hash that adds the adjacent words."""
        vertex_hashes = window_hashes(hashes, self.width)[self.first_word]
        prev_hashes = hashes[self.first_word - 1] * (self.place > 0)
        next_hashes = (
            hashes.take(self.first_word + self.width, mode="clip") * self.goes_on
        )
        return vertex_hashes, combine(combine(vertex_hashes, prev_hashes), next_hashes)

    def within(self, marks: _Marks) -> np.ndarray:
        return coverage_mask(
            self.offsets[marks.text] + marks.start, marks.length, len(self.text)
        )

    def stretches(self, start_indices: np.ndarray, lengths: np.ndarray | int) -> _Marks:
        return _Marks(self.text[start_indices], self.place[start_indices], lengths)


def _minimizer_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return runs of consecutive vertices that share a minimizer, with its hash as `name`."""
    width = min(_MINIMIZER_WORDS, window // 2)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            walks = _Walks(chunk["text"], window)
            hashes = walks.words.hashes()
            ngram_hashes = window_hashes(hashes, width)
            sort_keys = ngram_hashes << 32 | np.arange(
                len(ngram_hashes), dtype=np.uint64
            )
            min_keys = reduce_windows(np.minimum, sort_keys, window - width)[
                walks.first_word
            ]
            minimizers = (min_keys & _LOW_BITS).view(np.int64)
            run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
            yield walks.stretches(
                run_starts, np.diff(run_starts, append=len(min_keys))
            ).rows(
                chunk,
                name=ngram_hashes[minimizers[run_starts]].view(np.int64),
                context=np.add.reduceat(walks.vertices(hashes)[1], run_starts).view(
                    np.int64
                ),
            )

    return texts.mapInArrow(find_runs, _SEGMENTS_SCHEMA)


def _branching_vertices(docs_with_runs: DataFrame, window: int) -> DataFrame:
    """Expand branching runs into one segment per vertex."""

    def expand_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            walks = _Walks(chunk["text"], window)
            runs = _Marks.of(chunk["runs"])
            indices = np.flatnonzero(walks.within(runs.where(runs.forks)))
            hashes, contexts = walks.vertices(walks.words.hashes())
            yield walks.stretches(indices, 1).rows(
                chunk,
                name=hashes[indices].view(np.int64),
                context=contexts[indices].view(np.int64),
            )

    return docs_with_runs.mapInArrow(expand_runs, _SEGMENTS_SCHEMA)


def _repeated_segments(segments: DataFrame, column: str) -> DataFrame:
    """Collect each text's segments with a repeated `name`, flagged as branching if contexts differ."""
    repeated = with_group_summary(
        segments,
        ["name"],
        ["key", "mark"],
        (F.min("context") != F.max("context")).cast("long").alias("forks"),
        count("*").alias("visits"),
        having=col("visits") > 1,
    )
    flagged = repeated.withColumn("mark", col("mark") + col("forks"))
    return pin_and_release(_group_marks_by_text(flagged, column)).hint("merge")


def _group_marks_by_text(segments: DataFrame, column: str) -> DataFrame:
    """Collect each text's marks into an array, whose size is bounded by the text's word count."""
    return (
        segments.groupBy(*_TEXT_KEYS)
        .agg(collect_set("mark").alias(column))
        .hint("merge")
    )


def _non_branching_paths(marked_docs: DataFrame, window: int) -> DataFrame:
    """Return the span and digest of each maximal non-branching path between repeated vertices."""

    def compact_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            walks = _Walks(chunk["text"], window)
            runs = _Marks.of(chunk["runs"])
            vertices = _Marks.of(chunk["vertices"])
            is_repeated = walks.within(runs.where(~runs.forks)) | walks.within(vertices)
            is_junction = walks.within(vertices.where(vertices.forks))

            # Edge n connects vertex occurrences n and n + 1.
            has_edge = is_repeated & np.roll(is_repeated, -1) & walks.goes_on
            extends_path = has_edge & np.roll(has_edge, 1) & ~is_junction
            path_starts = np.flatnonzero(has_edge & ~extends_path)
            lengths = (
                np.flatnonzero(has_edge & ~np.roll(extends_path, -1))
                - path_starts
                + window
            )

            data, bounds = walks.words.joined()
            starts, view = walks.first_word[path_starts], memoryview(data)
            spans = zip(
                bounds[starts].tolist(), bounds[starts + lengths].tolist(), strict=True
            )
            digests = [
                hashlib.sha256(view[start:end]).digest()[:16] for start, end in spans
            ]
            paths = walks.stretches(path_starts, lengths)
            yield paths.rows(chunk, digest=pa.array(digests, pa.binary()))

    return marked_docs.mapInArrow(
        compact_paths, "key long, version int, mark long, digest binary"
    )


def _removal_result(text: Column, repeats: Column) -> Column:
    """Return a struct of word counts, removed spans and the remaining text (null if unchanged)."""

    @single_eval_udf(_REMOVAL_SCHEMA)
    def remove_spans(texts: pa.Array, marks: pa.Array) -> pa.Array:
        parts = [
            _remove_spans_batch(texts[rows], _Marks.of(marks[rows]))
            for rows in text_slices(texts)
        ]
        return pa.concat_arrays(parts)

    return remove_spans(text, repeats)


def _remove_spans_batch(texts: pa.Array, repeats: _Marks) -> pa.StructArray:
    words = Words.of(texts)
    rows, positions = expand_counts(words.counts)
    removed = coverage_mask(
        words.offsets[repeats.text] + repeats.start, repeats.length, len(rows)
    )
    extends_span = removed & np.roll(removed, 1) & (positions > 0)
    first = np.flatnonzero(removed & ~extends_span)
    last = np.flatnonzero(removed & ~np.roll(extends_span, -1))
    span_rows = rows[first]
    spans = pa.StructArray.from_arrays(
        [positions[first], last - first + 1], ["start", "length"]
    )
    span_offsets = np.searchsorted(span_rows, np.arange(len(texts) + 1))
    n_removed = np.bincount(rows[removed], minlength=len(texts))

    # A span's byte range ends at the next word, or at the line feed `Words` appends to the text.
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    line_feeds = np.cumsum(sizes + 1) - 1
    starts = words.starts[first]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[last + 1], line_feeds[span_rows]
    )
    keep_mask = np.repeat(n_removed > 0, sizes + 1)
    keep_mask[line_feeds] = False
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        keep_mask[start:end] = False
    new_sizes = (sizes - np.diff(counts_to_offsets(ends - starts)[span_offsets])) * (
        n_removed > 0
    )
    cleaned_texts = to_binary(words.data[keep_mask], counts_to_offsets(new_sizes)).cast(
        pa.string()
    )

    return pa.StructArray.from_arrays(
        [
            pc.if_else(n_removed > 0, cleaned_texts, None),
            words.counts,
            n_removed,
            pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        ],
        ["text", "n_words", "n_removed", "spans"],
    )
