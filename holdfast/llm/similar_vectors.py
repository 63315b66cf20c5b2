"""Near-duplicate embedding detection using a pivot-permutation index and exact verification.

A vector's signature is its ordered list of nearest pivots (Chavez et al. 2008), the first few of
which determine its posting lists. Two vectors in the same list are a candidate pair if their
signatures share enough pivots (Tellez et al. 2011). Candidates are verified by cosine similarity.

Each pair is counted only in the shared posting list with the lowest pivot ids, so links are counted
once without being materialised. Long lists are split into blocks, never truncated. Lists are
searched in batches, so only about one copy of the vectors is shuffled at a time.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    unhex,
    xxhash64,
)

from holdfast.functions.draws import seeded_hash
from holdfast.llm.arrays import (
    expand_counts,
    from_binary,
    counts_to_offsets,
    rows_from_binary,
    rows_to_binary,
    to_binary,
)
from holdfast.llm.components import connected_components, local_connected_components
from holdfast.llm.pivots import (
    CELLS_PER_BATCH,
    PROBES,
    PivotIndex,
    Pivots,
    calibrate_index,
    l2_normalize,
)
from holdfast.llm.stages import pin_and_release, use_small_batches
from holdfast.operators.reshaping import get_unused_column_name
from holdfast.operators.skew import salt, salted_join, salt_bitmask, with_group_summary
from holdfast.operators.summaries import join_summary
from holdfast.sources.scratch import materialise, delete_materialised

# Maximum size of the vector sample collected to the driver for pivot selection.
_SAMPLE_BYTES = 128 << 20


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    index: PivotIndex = PivotIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `threshold`.

    Adds `n_links`, the number of directly linked vectors; `component_id`, the minimum id in the
    connected component; and `kept`, true if the row has that id. Vectors that are null, empty or
    zero, contain a null or non-finite value, or have a null id are kept and never linked. Vectors
    of different dimensions are never linked. Rows with the same id count as one vector, the
    bytewise minimum. Empty input returns no rows, and existing output columns are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    use_small_batches(vectors.sparkSession)
    key = col(id_column).cast("long")
    is_float32 = vectors.select(vector_column).dtypes[0][1] == "array<float>"
    sql_type, dtype = (
        ("array<float>", np.float32) if is_float32 else ("array<double>", np.float64)
    )
    input_df = vectors.select(
        key.alias("key"), col(vector_column).cast(sql_type).alias("vector")
    )
    valid_df = (
        _valid_vectors(input_df.dropna())
        .groupBy("key")
        .agg(F.min("vector").alias("vector"))
    )
    dedup_aggs = F.min("key").alias("original"), count("*").alias("copies")
    salt_mask = salt_bitmask(salt("key")).alias("spread")
    valid_df = valid_df.withColumn("digest", unhex(sha2("vector", 256)))
    valid_df = with_group_summary(valid_df, ["digest"], ["key"], *dedup_aggs, salt_mask)
    valid_df = pin_and_release(valid_df.drop("digest"))

    distinct_df = valid_df.where("key = original").select("key", "vector", "copies")
    pivots, index = _fit_index(distinct_df, dtype, threshold, index)
    entries = materialise(_assign_pivots(distinct_df, dtype, pivots, index))
    members = materialise(valid_df.drop("vector"))
    delete_materialised(valid_df)
    searches = (
        _search(batch, dtype, threshold, index)
        for batch in _batch_posting_lists(entries, index)
    )
    matches = reduce(DataFrame.union, map(pin_and_release, searches))
    delete_materialised(entries)

    link_summary = (
        members.where("key = original")
        .selectExpr("key AS node", "spread AS salts")
        .join(matches.groupBy("node").agg(F.sum("links").alias("links")), "node")
        .join(connected_components(matches.select("node", "parent")), "node", "left")
    )
    node, degree, root = (
        get_unused_column_name(vectors, name) for name in ("node", "degree", "root")
    )
    join_condition = [col("original") == col("node")]
    results = salted_join(
        members, salt("key"), link_summary, join_condition, "left"
    ).select(
        col("key").alias(node),
        (coalesce("links", lit(0)) + col("copies") - 1).alias(degree),
        coalesce("parent", "original").alias(root),
    )
    output_columns = {
        "n_links": coalesce(degree, lit(0)),
        "component_id": coalesce(root, key),
        "kept": coalesce(col(root) == key, lit(True)),
    }
    joined_df = vectors.join(results, key == col(node), "left")
    return joined_df.withColumns(output_columns).drop(node, degree, root)


def _valid_vectors(df: DataFrame) -> DataFrame:
    """Return `key` and the binary-encoded `vector` for every finite, non-zero vector."""

    def encode_valid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["vector"].flatten().to_numpy(zero_copy_only=False)
            offsets = counts_to_offsets(
                pc.list_value_length(batch["vector"]).to_numpy()
            )
            n_nonfinite = np.diff(counts_to_offsets(~np.isfinite(values))[offsets])
            n_nonzero = np.diff(counts_to_offsets(values != 0)[offsets])
            encoded = pa.record_batch(
                {"key": batch["key"], "vector": to_binary(values, offsets)}
            )
            yield encoded.filter((n_nonfinite == 0) & (n_nonzero > 0))

    return df.mapInArrow(encode_valid, "key long, vector binary")


def _to_unit_vectors(vectors: pa.Array, dtype, dim: int) -> np.ndarray:
    """Decode to float32 unit vectors of size `dim`, summing extra dimensions modulo `dim`."""
    values, offsets = from_binary(vectors, dtype)
    row, position = expand_counts(np.diff(offsets))
    values = values / np.maximum.reduceat(np.abs(values), offsets[:-1])[row]
    cells = np.bincount(row * dim + position % dim, values, len(vectors) * dim)
    return l2_normalize(cells.reshape(len(vectors), dim).astype(np.float32))


def _fit_index(
    distinct_df: DataFrame, dtype, threshold: float, index: PivotIndex
) -> tuple[Pivots, PivotIndex]:
    """Select pivots from a bounded sample and calibrate the index for sufficient recall."""
    n_vectors, max_bytes = distinct_df.agg(count("*"), F.max(length("vector"))).first()
    if n_vectors == 0:
        return Pivots.among(np.ones((1, 1), np.float32), 1, threshold), index

    def fit(n_pivots: int) -> tuple[Pivots, PivotIndex]:
        sample_size = min(2 * n_pivots + PROBES, max(_SAMPLE_BYTES // max_bytes, 1))
        sort_key = seeded_hash("pivots", "key", seed=index.seed).alias("draw")
        table = (
            distinct_df.select("vector", sort_key)
            .orderBy("draw")
            .limit(sample_size)
            .toArrow()
        )
        dim = (
            pc.max(pc.binary_length(table["vector"])).as_py()
            // np.dtype(dtype).itemsize
        )
        batches = table.sort_by("draw").to_batches(max(CELLS_PER_BATCH // dim, 1))
        sample = np.concatenate(
            [_to_unit_vectors(batch["vector"], dtype, dim) for batch in batches]
        )
        pivots = Pivots.among(sample, n_pivots, threshold)
        return pivots, calibrate_index(
            index, pivots, sample[-PROBES:], n_vectors, threshold
        )

    # If calibration adds index entries per vector, refit with more pivots to compensate.
    pivots, calibrated = fit(index.pivots_for(n_vectors))
    n_required = calibrated.pivots_for(n_vectors)
    return (
        fit(n_required)
        if n_required > index.pivots_for(n_vectors)
        else (pivots, calibrated)
    )


def _assign_pivots(
    distinct_df: DataFrame, dtype, pivots: Pivots, index: PivotIndex
) -> DataFrame:
    """Add each vector's ordered nearest pivots (`nearest`) and posting list keys (`lists`)."""
    broadcast_pivots = distinct_df.sparkSession.sparkContext.broadcast(tuple(pivots))
    n_pivots, dim = pivots.directions.shape
    ranks = range(min(index.entered, n_pivots))
    combos = np.array(list(combinations(ranks, min(index.key_size, n_pivots))))
    chunk_size = max(CELLS_PER_BATCH // max(combos.size, dim), 1)

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch[start : start + chunk_size]
                unit_vectors = _to_unit_vectors(chunk["vector"], dtype, dim)
                nearest = Pivots(*broadcast_pivots.value).nearest(
                    unit_vectors, index.described
                )
                nearest = nearest.astype(index.pivot_type)
                list_keys = np.sort(nearest[:, ranks])[:, combos].reshape(
                    -1, combos.shape[1]
                )
                offsets = np.arange(len(chunk) + 1, dtype=np.int32) * len(combos)
                lists = pa.ListArray.from_arrays(offsets, rows_to_binary(list_keys))
                chunk = chunk.append_column("nearest", rows_to_binary(nearest))
                yield chunk.append_column("lists", lists)

    schema = "key long, vector binary, copies long, nearest binary, lists array<binary>"
    return distinct_df.mapInArrow(add_signatures, schema)


def _batch_posting_lists(entries: DataFrame, index: PivotIndex) -> list[DataFrame]:
    """Explode to one row per vector and `list`, split into batches of complete posting lists."""
    entries = entries.withColumn("length", length("vector").cast("long"))
    vector_bytes, posting_bytes = entries.agg(
        F.sum("length"), F.sum(col("length") * size("lists"))
    ).first()
    n_batches = (
        math.ceil(posting_bytes / max(vector_bytes, index.wave_bytes))
        if vector_bytes
        else 1
    )
    postings = entries.withColumn("list", explode("lists")).drop("lists")
    return [
        postings.where(pmod(xxhash64("list"), n_batches) == i) for i in range(n_batches)
    ]


def _search(
    postings: DataFrame, dtype, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return each linked `node`, its `links` count and minimum `parent` per block pair of a list."""
    # Only oversized lists need their size joined in, so vectors are shuffled once, by block pair.
    sizes = (
        postings.groupBy("list", "length")
        .count()
        .where(col("count") > index.block_rows)
    )
    n_blocks = ceil(coalesce("count", lit(1)) / index.block_rows)
    paired_df = (
        join_summary(postings, sizes, ["list", "length"])
        .withColumn("block", pmod(xxhash64("list", "key"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )

    def verify_candidates(table: pa.Table) -> pa.Table:
        keys, copies, block = (
            table[name].to_numpy() for name in ("key", "copies", "block")
        )
        low = table["low"][0].as_py()
        high = table["high"][0].as_py()
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        list_key = np.frombuffer(table["list"][0].as_py(), index.pivot_type)
        nearest = rows_from_binary(table["nearest"], index.pivot_type)
        candidates = _candidate_mask(nearest[left], nearest[right], list_key, index)
        if low == high:
            candidates = np.triu(candidates, 1)

        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        left = left[rows]
        right = right[columns]
        candidates = candidates[rows][:, columns]
        values = rows_from_binary(table["vector"], dtype)
        row, column = np.nonzero(
            candidates & (_pairwise_cosine(values[left], values[right]) >= threshold)
        )
        src, dst = left[row], right[column]

        links = np.zeros(len(keys), np.int64)
        np.add.at(links, src, copies[dst])
        np.add.at(links, dst, copies[src])
        parents = local_connected_components(keys, src, dst)
        return pa.table({"node": keys, "links": links, "parent": parents}).filter(
            links > 0
        )

    block_pairs = paired_df.drop("count", "other").groupBy(
        "list", "length", "low", "high"
    )
    return block_pairs.applyInArrow(
        verify_candidates, "node long, links long, parent long"
    )


def _candidate_mask(
    left: np.ndarray, right: np.ndarray, list_key: np.ndarray, index: PivotIndex
) -> np.ndarray:
    """Flag signature pairs that share enough pivots and no posting list before `list_key`."""
    enough_overlap = _count_shared_pivots(left, right) >= min(
        index.min_shared, left.shape[1]
    )
    left = left[:, : index.entered]
    right = right[:, : index.entered]
    prefix_overlap = _count_shared_pivots(
        np.where(left <= list_key[-1], left, -1), right
    )
    return enough_overlap & (prefix_overlap == len(list_key))


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right rows."""
    pivots, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    membership = np.zeros((len(pivots), len(right)), np.min_scalar_type(left.shape[1]))
    membership[codes[len(left) :], np.arange(len(right))[:, None]] = 1
    return sum(membership[column] for column in codes[: len(left)].T)


def _pairwise_cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    left, right = (
        np.ldexp(
            rows.astype(np.float64),
            -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1],
        )
        for rows in (left, right)
    )
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )
