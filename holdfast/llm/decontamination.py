"""Remove test set contamination from training texts, using suffix automata of the test items.

The items are partitioned into size-bounded shards, and a task builds the automaton for each shard.
The automata are broadcast, so the texts are scanned without a shuffle. If there are too many to
broadcast at once, they run in batches, and only the matches from earlier batches are materialised
and joined back.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    sha2,
    struct,
)

from holdfast.functions.numeric import floor_div
from holdfast.llm.arrays import CHUNK_BYTES, coverage_mask, slice_by_size, text_slices
from holdfast.llm.columns import sanitize_text
from holdfast.llm.stages import single_eval_udf, use_small_batches
from holdfast.llm.suffix_automaton import UNKNOWN, SuffixAutomaton
from holdfast.llm.words import PUNCTUATION, Words, to_terminated_bytes
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.reshaping import get_unused_column_name
from holdfast.operators.skew import spread_join
from holdfast.sources.scratch import materialise, materialise_with_count

# Byte translation table that lowercases A-Z and maps word separators to spaces.
_NORMALIZATION_TABLE = re.sub(b"[%s]" % PUNCTUATION, b" ", bytes(range(256)).lower())
_ARRAYS = SuffixAutomaton._fields[1:-1]
_AUTOMATON_SCHEMA = (
    "shard long, vocabulary binary, item_ids array<string>, "
    + ", ".join(f"{name} binary" for name in _ARRAYS)
)
_SPANS_TYPE = "array<struct<start: long, length: long>>"
_MATCHES_SCHEMA = f"n_words long, n_hit long, spans {_SPANS_TYPE}, items array<string>, cleaned string"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and memory limits for decontamination.

    A word sequence shared with a test item is contaminated if it has at least `words` words, or at
    least a `coverage` fraction of the item's words. Each automaton is built from `shard_bytes` of
    items plus at most one more item. Building it takes about 100 times that much memory, and the
    result takes about 15 times. Up to `shards_per_turn` automata are broadcast per batch.
    """

    words: int = 10
    coverage: float = 1.0
    shard_bytes: int = 4 << 20
    shards_per_turn: int = 4

    def __post_init__(self):
        if min(self.words, self.shard_bytes, self.shards_per_turn) < 1:
            raise ValueError("words, bytes and shards must be positive")
        if not 0 < self.coverage <= 1:
            raise ValueError("the coverage must be above 0 and at most 1")

    def window_for(self, item_words: int) -> int:
        """Return the minimum match length, in words, for an item with `item_words` words."""
        return min(self.words, math.ceil(Fraction(str(self.coverage)) * item_words))


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    limits: DecontaminationConfig = DecontaminationConfig(),
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Remove each contaminated span, from its first word to its last, and report the matches.

    Words are split on ASCII whitespace and punctuation, and A-Z are lowercased for matching. Each
    row gets `n_words`; `n_hit`, the number of contaminated words; `spans`, their ranges as
    zero-based `start` and `length` in words; and `items`, the matched item ids as sorted strings.
    Matching runs on the original text, and everything outside the spans is preserved byte for byte.

    Null or empty texts have no words and are unchanged, and duplicate rows get identical results.
    Items without words never match, item rows with the same id count as one item, and a null item
    id is reported as an empty string. If `items` is empty, all texts are unchanged; if `docs` is
    empty, so is the result. Result columns overwrite input columns of the same name. Each text is
    processed whole regardless of length, using about 15 times its size in memory.
    """
    use_small_batches(docs.sparkSession)
    item_id = coalesce(col(item_id_column).cast("string"), lit("")).alias("item")
    test_items = items.select(item_id, sanitize_text(item_text_column).alias("text"))
    automata, num_shards = materialise_with_count(_build_automata(test_items, limits))
    *prior_batches, last_batch = _batch_automata(automata, num_shards, limits)

    text = sanitize_text(text_column)
    digest_col = get_unused_column_name(docs, "digest")
    matches_col = get_unused_column_name(docs, "found")
    df = docs.withColumn(matches_col, _null_matches())
    if prior_batches:
        hits = _find_contaminated_texts(
            docs.select(text.alias("text")), prior_batches
        ).toDF(digest_col, matches_col)
        df = spread_join(
            docs.withColumn(digest_col, sha2(text, 256)), hits, [digest_col], "left"
        )
    df = df.withColumn(
        matches_col, _search(_broadcast(last_batch), text, col(matches_col))
    )
    results = {
        name: col(matches_col)[name] for name in ("n_words", "n_hit", "spans", "items")
    }
    cleaned = {text_column: coalesce(col(matches_col)["cleaned"], text_column)}
    return df.withColumns(results | cleaned).drop(digest_col, matches_col)


def _build_automata(items: DataFrame, limits: DecontaminationConfig) -> DataFrame:
    """Shard the items by size and return one row per `shard` with its serialized automaton."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        texts = shard["text"].cast(pa.binary()).to_pylist()
        words = (text.translate(_NORMALIZATION_TABLE).split() for text in texts)
        automaton = SuffixAutomaton.of(
            zip(shard["item"].to_pylist(), words, strict=True), limits.window_for
        )
        columns = {
            "shard": shard["shard"][:1],
            "vocabulary": [b" ".join(automaton.vocabulary)],
            "item_ids": pa.array([automaton.item_ids], pa.list_(pa.string())),
        }
        return pa.table(
            columns | {name: [getattr(automaton, name).tobytes()] for name in _ARRAYS}
        )

    size = (octet_length("text").cast("long") + octet_length("item")).alias("bytes")
    sized_df, count = materialise_with_count(items.distinct().select("*", size))
    totals_df = with_running_totals(
        sized_df, ["item", "text"], sums=["bytes"], largest_group=count
    )
    shard_id = floor_div(col("running_bytes") - col("bytes"), limits.shard_bytes)
    return (
        totals_df.select(shard_id.alias("shard"), "item", "text")
        .groupBy("shard")
        .applyInArrow(build_automaton, _AUTOMATON_SCHEMA)
    )


def _batch_automata(
    automata: DataFrame, num_shards: int, limits: DecontaminationConfig
) -> list[DataFrame]:
    """Split the automata into broadcastable batches; return one empty batch if there are none."""
    if num_shards <= limits.shards_per_turn:
        return [automata]
    batch_id = floor_div("shard", limits.shards_per_turn)
    return [
        automata.where(batch_id == n)
        for (n,) in automata.select(batch_id).distinct().collect()
    ]


def _broadcast(batch: DataFrame) -> Broadcast:
    automata = [
        (
            {
                word: word_id
                for word_id, word in enumerate(row["vocabulary"].split(), 1)
            },
            *(np.frombuffer(row[name], np.int32) for name in _ARRAYS),
            row["item_ids"],
        )
        for row in batch.toArrow().to_pylist()
    ]
    return batch.sparkSession.sparkContext.broadcast(automata)


def _null_matches() -> Column:
    return lit(None).cast(f"struct<spans: {_SPANS_TYPE}, items: array<string>>")


def _find_contaminated_texts(
    texts: DataFrame, batches: Sequence[DataFrame]
) -> DataFrame:
    """Return the digest, spans and item ids of each text matched by any batch of automata."""
    match_dfs = []
    for batch in batches:
        automata = _broadcast(batch)
        searched = texts.withColumn(
            "found", _search(automata, col("text"), _null_matches())
        )
        contaminated = searched.where("found.n_hit > 0").select(
            sha2("text", 256).alias("digest"), "found.spans", "found.items"
        )
        match_dfs.append(materialise(contaminated.dropDuplicates(["digest"])))
        automata.unpersist()
    aggregates = (
        flatten(collect_list(name)).alias(name) for name in ("spans", "items")
    )
    return reduce(DataFrame.union, match_dfs).groupBy("digest").agg(struct(*aggregates))


def _search(
    broadcast_automata: Broadcast, text: Column, prior_matches: Column
) -> Column:
    """Match the text against the broadcast automata and merge the results with `prior_matches`."""

    @single_eval_udf(_MATCHES_SCHEMA)
    def match_texts(texts: pa.Array, prior: pa.Array) -> pa.Array:
        automata = [SuffixAutomaton(*fields) for fields in broadcast_automata.value]
        chunks = (
            _match_batch(texts[rows], prior[rows], automata)
            for rows in text_slices(texts)
        )
        return pa.concat_arrays(list(chunks))

    return match_texts(text, prior_matches)


def _match_batch(
    texts: pa.Array, prior_matches: pa.Array, automata: Sequence[SuffixAutomaton]
) -> pa.Array:
    """Return one `_MATCHES_SCHEMA` struct per text. Runs on executors.

    The `cleaned` field is null for unchanged texts.
    """
    data, byte_offsets = to_terminated_bytes(texts)
    words = _normalize_words(data, byte_offsets)
    hit_mask = np.zeros(len(words.starts), bool)
    item_ids = [set() for _ in range(len(texts))]
    for text_idx in np.flatnonzero(prior_matches.is_valid()):
        item_ids[text_idx].update(prior_matches[text_idx]["items"].as_py())
        for span in prior_matches[text_idx]["spans"].as_py():
            hit_mask[words.offsets[text_idx] + span["start"] :][: span["length"]] = True

    for automaton, stream in zip(automata, _encode_words(words, automata), strict=True):
        positions, windows = automaton.find(stream)
        # Account for the separator token inserted before each text in the stream.
        text_indices = (
            np.searchsorted(words.offsets + np.arange(len(texts) + 1), positions) - 1
        )
        lengths = automaton.window_lengths[windows]
        hit_mask |= coverage_mask(
            positions - text_indices - lengths, lengths, len(hit_mask)
        )
        matched, group_starts = np.unique(text_indices, return_index=True)
        for text_idx, text_windows in zip(
            matched, np.split(windows, group_starts)[1:], strict=True
        ):
            item_ids[text_idx] |= automaton.items_with(text_windows)

    spans = [[]] * len(texts)
    cleaned = [None] * len(texts)
    for text_idx in (i for i, ids in enumerate(item_ids) if ids):
        offset, end = words.offsets[text_idx : text_idx + 2]
        boundaries = np.flatnonzero(
            np.diff(hit_mask[offset:end], prepend=False, append=False)
        )
        first_idx = boundaries[::2]
        last_idx = boundaries[1::2] - 1
        spans[text_idx] = list(
            zip(first_idx.tolist(), (last_idx - first_idx + 1).tolist(), strict=True)
        )
        clean_starts = [
            byte_offsets[text_idx],
            *(words.starts[offset + last_idx] + words.lengths[offset + last_idx]),
        ]
        clean_ends = [*words.starts[offset + first_idx], byte_offsets[text_idx + 1] - 1]
        cleaned[text_idx] = b"".join(
            data[a:b] for a, b in zip(clean_starts, clean_ends, strict=True)
        )
    columns = {
        "n_words": pa.array(words.counts),
        "n_hit": pa.array(
            [sum(length for _, length in text_spans) for text_spans in spans],
            pa.int64(),
        ),
        "spans": pa.array(spans, _SPANS_ARROW_TYPE),
        "items": pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        "cleaned": pa.array(cleaned, pa.string()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _normalize_words(data: np.ndarray, byte_offsets: np.ndarray) -> Words:
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    boundaries = np.flatnonzero(np.diff(normalized == ord(" "), prepend=True))
    starts, ends = boundaries[::2], boundaries[1::2]
    return Words(
        normalized, starts, ends - starts, np.searchsorted(starts, byte_offsets)
    )


def _encode_words(
    words: Words, automata: Sequence[SuffixAutomaton]
) -> Iterator[np.ndarray]:
    """Encode the words with each automaton's vocabulary, inserting `UNKNOWN` before every text."""
    word_ids = np.zeros((len(automata), len(words.starts)), np.int32)
    for chunk in slice_by_size(words.lengths, CHUNK_BYTES):
        end = words.starts[chunk.stop - 1] + words.lengths[chunk.stop - 1]
        tokens = words.data[words.starts[chunk.start] : end].tobytes().split()
        for ids, automaton in zip(word_ids, automata, strict=True):
            ids[chunk] = automaton.numbered(tokens)
    return (np.insert(ids, words.offsets[:-1], UNKNOWN) for ids in word_ids)
