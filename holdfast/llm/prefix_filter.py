"""Prefix filtering to find near-duplicate candidates without comparing all pairs of texts.

Shingles are ordered globally by ascending document frequency. The overlap of two texts is bounded
by either one's suffix weight from their first shared shingle (Xiao et al. 2008). Each text is
therefore indexed only under its first few shingles, along with the maximum weight of a text that
the suffix could still match. A text with enough unique shingles, such as a page that shares only
boilerplate, is not indexed at all.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from holdfast.llm.arrays import expand_counts
from holdfast.llm.darts import SimilarityConfig

# Much smaller than any shingle weight, and much larger than the rounding error of their sums.
_TOLERANCE = 1e-3


def build_prefix_index(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build an inverted index from rows of `key`, `class`, `text` and a `cell` of bounded size.

    Each entry holds its shingle as `bucket`, and the text's `key`, `total` weight and `reach` (the
    maximum weight of a match). Any two matching texts from different classes share a bucket in
    which neither one's `total` exceeds the other's `reach`.
    """

    def index_prefixes(cell: pa.Table, shared: pa.Table) -> pa.Table:
        sets, shared = config.shingles(cell["text"]), shared.sort_by("shingle")
        shingles = sets.elements.view(np.int64)
        totals = sets.totals()
        vocab, doc_freq = (
            np.append(shared[name].to_numpy(), 0) for name in ("shingle", "holders")
        )
        positions = np.searchsorted(vocab[:-1], shingles)
        doc_freq = np.where(vocab[positions] == shingles, doc_freq[positions], 0)

        rows = expand_counts(np.diff(sets.offsets))[0]
        order = np.lexsort((doc_freq, rows))
        prefix_sums = np.cumsum(sets.weights[order]) - sets.weights[order]
        suffix_weights = (
            totals[rows] - (prefix_sums - prefix_sums[sets.offsets[rows]]) + _TOLERANCE
        )
        reach = (
            suffix_weights * (1 + config.threshold) / config.threshold - totals[rows]
        )
        mask = (doc_freq[order] > 0) & (reach >= config.threshold * totals[rows])
        rows = rows[mask]
        entries = (
            shingles[order][mask],
            cell["key"].to_numpy()[rows],
            totals[rows],
            reach[mask],
        )
        return pa.table(entries, ["bucket", "key", "total", "reach"])

    cogrouped = texts.groupBy("cell").cogroup(
        _shared_shingles(texts, config).groupBy("found_in")
    )
    return cogrouped.applyInArrow(
        index_prefixes, "bucket long, key long, total double, reach double"
    )


def _shared_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the document frequency (`holders`) of each cross-class shingle, one row per cell."""

    def count_shingles(cell: pa.Table) -> pa.Table:
        sets = config.shingles(cell["text"])
        order = np.argsort(sets.elements)
        shingles, starts, doc_freq = np.unique(
            sets.elements[order], True, return_counts=True
        )
        classes = cell["class"].to_numpy().repeat(np.diff(sets.offsets))[order]
        min_class, max_class = (
            op.reduceat(classes, starts) for op in (np.minimum, np.maximum)
        )
        return pa.table(
            {
                "found_in": np.full(len(shingles), cell["cell"][0].as_py()),
                "shingle": shingles.view(np.int64),
                "holders": doc_freq,
                "owner": pa.array(min_class, mask=min_class != max_class),
            }
        )

    schema = "found_in long, shingle long, holders long, owner long"
    cell_counts = texts.groupBy("cell").applyInArrow(count_shingles, schema)
    # Skew is bounded: even the most common shingle has only one of each cell's hundreds of rows.
    by_shingle = Window.partitionBy("shingle")
    owners_differ = F.min("owner").over(by_shingle) != F.max("owner").over(by_shingle)
    global_counts = cell_counts.select(
        "found_in",
        "shingle",
        F.sum("holders").over(by_shingle).alias("holders"),
        (F.max(isnull("owner")).over(by_shingle) | owners_differ).alias("is_shared"),
    )
    return global_counts.where("is_shared").drop("is_shared")
