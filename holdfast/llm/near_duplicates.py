"""Near-duplicate detection using LSH banding of DartMinHash signatures and exact verification.

1. Set aside exact duplicates, and assign each remaining document to one bucket per signature band.
2. Group documents that share a bucket around a leader, in bounded-size comparison groups (cells).
   A task compares a cell's texts and returns a spanning forest of their links instead of all pairs.
3. Replace buckets that still contain several duplicate classes with prefix-filter posting lists,
   pruning every document that cannot be similar enough to another class.
4. Compare documents outside a list's largest class against that class's panel: one block of its
   most representative documents. This finds nearly all remaining members of the class.
5. Compare the rest block by block, skipping comparisons within the largest class.

No bucket is truncated: any two documents that share one are connected, compared or proven
dissimilar. Steps 1 to 4 run in linear time. Step 5 is quadratic, but only in the documents that
consist almost entirely of common shingles and have not matched in any earlier comparison.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from holdfast.functions.numeric import floor_div
from holdfast.llm import darts
from holdfast.llm.arrays import combine, mix64, text_chunks
from holdfast.llm.columns import document_key, sanitize_text
from holdfast.llm.components import connected_components, local_connected_components
from holdfast.llm.darts import SimilarityConfig
from holdfast.llm.prefix_filter import build_prefix_index
from holdfast.llm.stages import pin_and_release, use_small_batches
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.reshaping import get_unused_column_name
from holdfast.operators.skew import spread_join, with_group_summary
from holdfast.sources.scratch import materialise, materialise_with_count

# Per-row overhead added to the text size, so that a byte limit also bounds the row count.
_ROW_BYTES = 2_048
# Classes with at least this many documents get dedicated blocks.
_LARGE_CLASS = 64
_ROUNDING_TOLERANCE = 1e-12


def near_duplicate_classes(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `class_id`, the minimum id in the row's connected component, and `kept`, true for that id.

    Texts are compared in full. A text shorter than a shingle only matches identical words, so null
    and empty texts form one class. Rows with the same id count as one document and share a class.
    A null id gets a surrogate key above the usual id range. Empty input returns no rows, and output
    columns overwrite existing ones of the same name. A task needs about 25 times the size of a long
    text in memory.
    """
    key = document_key(id_column, text_column)
    classes = _find_duplicate_classes(
        docs.select(key.alias("key"), sanitize_text(text_column).alias("text")),
        likeness,
    )
    key_column, node_column, parent_column = (
        get_unused_column_name(docs, name) for name in ("key", "node", "parent")
    )
    joined = docs.withColumn(key_column, key).join(
        classes.toDF(node_column, parent_column),
        col(key_column) == col(node_column),
        "left",
    )
    output_columns = {
        "class_id": coalesce(parent_column, key_column),
        "kept": col(parent_column).isNull(),
    }
    return joined.withColumns(output_columns).drop(
        key_column, node_column, parent_column
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one unchanged row per duplicate class: the first when ordered by id, then text."""
    key = document_key(id_column, text_column)
    classes = _find_duplicate_classes(
        docs.select(key.alias("key"), sanitize_text(text_column).alias("text")),
        likeness,
    )
    key_column = get_unused_column_name(docs, "key")
    rank_column = get_unused_column_name(docs, "place")
    keyed = docs.withColumn(key_column, key)
    if (
        docs.groupBy(col(id_column).cast("long").alias("id"))
        .count()
        .where("count > 1")
        .count()
    ):
        # Spark keeps only the first row per id in each task before the shuffle.
        row_number = F.row_number().over(
            Window.partitionBy(key_column).orderBy(text_column)
        )
        keyed = keyed.withColumn(rank_column, row_number).where(col(rank_column) == 1)
    return keyed.join(
        classes.select(col("node").alias(key_column)), key_column, "left_anti"
    ).drop(key_column, rank_column)


def _find_duplicate_classes(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Map each duplicate (`node`) to the minimum key in its class (`parent`), omitting roots."""
    use_small_batches(texts.sparkSession)
    signatures = with_group_summary(
        materialise(_compute_signatures(texts, likeness)),
        ["digest"],
        ["key"],
        F.min("key").alias("original"),
    )
    members = materialise(_bucket_members(signatures.where("key = original")))
    leaders = members.groupBy("key").agg(
        min_by("leader", xxhash64("leader")).alias("home")
    )
    row_bytes = octet_length("text").cast("long") + _ROW_BYTES
    candidates = pin_and_release(
        texts.join(leaders, "key").distinct().withColumn("bytes", row_bytes)
    )

    links, assignments = _cluster_around_leaders(candidates, likeness)
    prefix_index = pin_and_release(
        build_prefix_index(
            _unresolved_candidates(members, assignments, candidates), likeness
        )
    )
    for panel_only in (True, False):
        entries, count = materialise_with_count(
            _unresolved_entries(prefix_index, assignments)
        )
        if count == 0:
            break
        new_links = materialise(
            _links(
                _pair_blocks(entries, likeness.block_bytes, panel_only),
                candidates,
                likeness,
            )
        )
        links = links.union(new_links)
        assignments = _reassign_classes(assignments, new_links)
    exact_links = signatures.select("key", "original")
    return connected_components(links.select("key", "class").union(exact_links))


def _compute_signatures(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's `key`, a `digest` of its words, and its LSH `buckets`, one per band."""
    num_hashes = likeness.bands * likeness.band_width

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, per_row=_ROW_BYTES):
            words = likeness.words(chunk["text"])
            data, bounds = words.joined()
            spans = pairwise(bounds[words.offsets])
            digests = [
                hashlib.sha256(data[start:end]).digest()[:16] for start, end in spans
            ]

            shingle_sets = darts.shingles(
                words, likeness.shingle_words, likeness.weighting
            )
            hashes = combine(
                mix64(
                    darts.minhash_signatures(shingle_sets, num_hashes, likeness.seed)
                ),
                np.arange(num_hashes),
            )
            buckets = hashes.reshape(-1, likeness.band_width).sum(axis=1).view(np.int64)
            offsets = np.arange(len(chunk) + 1, dtype=np.int32) * likeness.bands
            buckets = pa.ListArray.from_arrays(offsets, buckets)
            yield pa.record_batch(
                {"key": chunk["key"], "digest": digests, "buckets": buckets}
            )

    return texts.mapInArrow(
        hash_partition, "key long, digest binary, buckets array<long>"
    )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return (`key`, `bucket`, `leader`) rows for buckets with more than one member."""
    # Leaders are chosen by hash, so that the leader of a large bucket outranks those of small ones.
    members = with_group_summary(
        signatures.select("key", explode("buckets").alias("bucket")),
        ["bucket"],
        ["key"],
        min_by("key", xxhash64("key")).alias("leader"),
        F.count("*").alias("size"),
        having=col("size") > 1,
    )
    return members.drop("size")


def _cluster_around_leaders(
    candidates: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Cluster the documents that share a leader (`home`), cell by cell.

    Returns the links and each document's `cell`, `class` and `standing` (merge priority). The
    leader has the highest priority within its cells. After this step, priority is the class size.
    """
    doc_sizes = candidates.groupBy("key", "home").agg(F.sum("bytes").alias("bytes"))
    cells = materialise(_assign_cells(doc_sizes, likeness.block_bytes))
    initial_state = {
        "class": col("key"),
        "standing": (col("key") == col("home")).cast("long"),
    }
    with_leaders = cells.select(
        "cell", "home", explode(array("key", "home")).alias("key")
    )
    links = materialise(
        _links(
            with_leaders.withColumns(initial_state).drop("home"), candidates, likeness
        )
    )
    assignments = _reassign_classes(cells.withColumns(initial_state), links).drop(
        "standing"
    )
    class_size = F.count("*").alias("standing")
    return links, materialise(
        with_group_summary(assignments, ["class"], ["key"], class_size)
    )


def _unresolved_candidates(
    members: DataFrame, assignments: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return texts sharing a bucket with one they are neither connected to nor compared with."""
    open_bounds = lit(0.0).alias("total"), lit(math.inf).alias("reach")
    entries = _unresolved_entries(
        members.select("bucket", "key", *open_bounds), assignments
    )
    return _with_texts(entries.select("key", "class", "cell"), candidates)


def _with_texts(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    return rows.distinct().join(candidates.select("key", "text").hint("merge"), "key")


def _assign_cells(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Add a `cell` id that hash-partitions each `home` into groups of about `block_bytes`."""
    with_totals = with_group_summary(
        documents, ["home"], ["key"], F.sum("bytes").alias("home_bytes")
    )
    cell_idx = pmod(xxhash64("home", "key"), ceil(col("home_bytes") / block_bytes))
    return with_totals.withColumn("cell", xxhash64("home", cell_idx)).drop("home_bytes")


def _links(
    cells: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare the texts in each `cell` and assign linked keys the `class` with highest `standing`.

    A class id is the key of a document connected to all its members. Each returned row is therefore
    also a graph edge, and together the rows span the cell's connected components.
    """

    def compare_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("standing", "descending"), ("class", "ascending")])
        similarities = darts.pairwise_jaccard(likeness.shingles(cell["text"]))
        adjacency = np.triu(similarities >= likeness.threshold - _ROUNDING_TOLERANCE, 1)
        roots = local_connected_components(np.arange(len(cell)), *np.nonzero(adjacency))
        reassigned = (
            cell.select(["class", "standing"])
            .take(roots)
            .add_column(0, "key", cell["key"])
        )
        return reassigned.filter(
            reassigned["class"].to_numpy() != cell["class"].to_numpy()
        )

    cell_texts = _with_texts(cells, candidates)
    return cell_texts.groupBy("cell").applyInArrow(
        compare_cell, "key long, class long, standing long"
    )


def _reassign_classes(assignments: DataFrame, links: DataFrame) -> DataFrame:
    """Reassign each document to its linked `class` with the highest `standing`, if any."""
    best_links = links.groupBy("key").agg(
        F.max(struct("standing", "class")).alias("best")
    )
    updates = {name: coalesce(f"best.{name}", name) for name in ("class", "standing")}
    return assignments.join(best_links, "key", "left").withColumns(updates).drop("best")


def _candidate_bounds() -> list[Column]:
    """Return the aggregates used to check whether a group may contain a match for an entry."""
    single_values = [
        when(F.min(name) == F.max(name), F.min(name)).alias(f"only_{name}")
        for name in ("class", "cell")
    ]
    return [
        *single_values,
        F.min("total").alias("least_total"),
        F.max("reach").alias("most_reach"),
    ]


def _within_candidate_bounds() -> Column:
    return expr("""
        NOT (class <=> only_class OR cell <=> only_cell)
        AND total <= most_reach AND least_total <= reach""")


def _unresolved_entries(entries: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return entries that may gain a link in their bucket. `in_main` flags its largest class."""
    entries = materialise(entries.join(assignments, "key"))
    with_bounds = with_group_summary(
        entries,
        ["bucket"],
        ["key"],
        F.max(struct("standing", "class"))["class"].alias("main_class"),
        *_candidate_bounds(),
        having=isnull("only_class") & isnull("only_cell"),
    )
    in_main = (col("class") == col("main_class")).alias("in_main")
    return with_bounds.where(_within_candidate_bounds()).select(
        *entries.columns, in_main
    )


def _pair_blocks(entries: DataFrame, block_bytes: int, panel_only: bool) -> DataFrame:
    """Build a `cell` for each pair of blocks that share a bucket, with the keys to compare."""
    entries = entries.join(_assign_blocks(entries, block_bytes), "key").drop(
        "home", "bytes"
    )
    entries = materialise(
        entries.where("on_panel OR NOT in_main") if panel_only else entries
    )
    blocks = entries.groupBy("bucket", "in_main", col("block").alias("other")).agg(
        *_candidate_bounds()
    )
    # Pair the main class with the others, both ways. The final pass also pairs the others together.
    non_main_targets = [True] if panel_only else [True, False]
    join_targets = when(col("in_main"), lit([False])).otherwise(lit(non_main_targets))
    candidate_blocks = blocks.withColumn("in_main", explode(join_targets))
    pairs = spread_join(
        entries, candidate_blocks.hint("merge"), ["bucket", "in_main"]
    ).where(_within_candidate_bounds())
    cell = xxhash64(least("block", "other"), greatest("block", "other"))
    return pairs.select(cell.alias("cell"), "key", "class", "standing")


def _assign_blocks(entries: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each `key` a `block`, and flag class representatives as `on_panel`.

    Each large class is split separately, in descending order of slack (`reach` / `total`), and its
    first block is its panel. Small classes are packed together, ordered by leader, and all their
    members are representatives.
    """
    is_large = col("standing") >= _LARGE_CLASS
    large_class = when(is_large, col("class"))
    leader = when(~is_large, col("home"))
    documents = entries.groupBy(
        "key", "bytes", large_class.alias("pool"), leader.alias("home")
    ).agg(F.max(col("reach") / col("total")).alias("spare"))
    ranked = with_running_totals(
        documents, ["home", desc("spare"), "key"], ["pool"], ["bytes"]
    )
    block_idx = floor_div(col("running_bytes") - col("bytes"), block_bytes)
    on_panel = (block_idx == 0) | isnull("pool")
    block = xxhash64(isnull("pool"), "pool", block_idx)
    return ranked.select("key", block.alias("block"), on_panel.alias("on_panel"))
