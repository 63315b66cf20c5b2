"""Data selection by importance resampling (DSIR, Xie et al. 2023).

The corpus and the target are each modelled as a distribution over hashed word n-grams. A document's
weight is the log-likelihood ratio of its n-grams under the target versus the corpus. Gumbel top-k
sampling then selects documents without replacement, with probability proportional to the likelihood
ratios. Logarithms are stored as integer thousandths, so sums are exact in any order.

N-gram counting is vectorised over each batch. The texts are concatenated with a sentinel after each
and tokenised in a single regex pass. A binary search over the sentinel positions maps each n-gram
to its document and detects n-grams that would cross a document boundary.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    desc,
    floor,
    left,
    lit,
    log,
    sha2,
    when,
)

from holdfast.functions.numeric import floor_div
from holdfast.llm.arrays import CHUNK_BYTES
from holdfast.llm.columns import document_key, sanitize_text, with_fields
from holdfast.llm.stages import single_eval_udf, use_small_batches
from holdfast.llm.words import PUNCTUATION
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.reshaping import get_unused_column_name
from holdfast.operators.skew import find_hot_keys, spread_join
from holdfast.settings import SEED
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import materialise

# Capped because every task holds the counts and gains for all buckets.
MAX_BUCKETS = 1 << 22

_UNITS_PER_NAT = 1_000
# This byte never occurs in UTF-8, so it cannot match a real word.
_SENTINEL = b"\xff"
_WORD = re.compile(b"[^%s]+" % PUNCTUATION)
_GAP = re.compile(b"[%s]" % PUNCTUATION)
_METRIC_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class HashedNgrams:
    """N-grams of 1 to `longest` words, bucketed by the CRC-32 of their space-joined words.

    Words are split on ASCII whitespace and punctuation, and A-Z are lowercased.
    """

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"n-grams need a word or more, and 1 to {MAX_BUCKETS:,} buckets"
            )

    def of(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (n, text indices, bucket ids) per chunk and n-gram length. Runs inside a task."""
        carryover, text_offset = [], 0
        for chunk in _words(texts):
            words = carryover + chunk
            hashes = np.fromiter(map(crc32, words), np.int64, len(words))
            hash_matches = np.flatnonzero(hashes == crc32(_SENTINEL)).tolist()
            ends = np.array(
                [*(i for i in hash_matches if words[i] == _SENTINEL), len(words)]
            )
            positions = np.arange(len(words))
            text_idx = np.searchsorted(ends, positions)
            words_left = ends[text_idx] - positions
            for n in range(1, self.longest + 1):
                if n > 1:
                    prefix_hashes = map(crc32, repeat(b" "), hashes.tolist())
                    hashes = np.fromiter(
                        map(crc32, words[n - 1 :], prefix_hashes), np.int64
                    )
                starts = np.flatnonzero(
                    (words_left >= n) & (positions + n > len(carryover))
                )
                yield n, text_offset + text_idx[starts], hashes[starts] % self.buckets
            tail = positions[(text_idx == len(ends) - 1) & (words_left < self.longest)]
            carryover = [words[i] for i in tail]
            text_offset = text_offset + len(ends) - 1

    def counts(self, docs: DataFrame, text_column: str = "text") -> np.ndarray:
        """Return the n-gram count per bucket across all texts."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for _, _, buckets in self.of(batch["text"]):
                    totals += np.bincount(buckets, minlength=self.buckets)
            nonempty = np.flatnonzero(totals)
            yield pa.record_batch({"bucket": nonempty, "n": totals[nonempty]})

        use_small_batches(docs.sparkSession)
        texts = docs.select(sanitize_text(text_column).alias("text"))
        partial_counts = texts.mapInArrow(count_partition, "bucket long, n long")
        bucket_counts = (
            partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        )
        totals = np.zeros(self.buckets, np.int64)
        totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
        return totals


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the words of all texts in bounded chunks, with a sentinel after each text."""
    joined = (
        (b" %s " % _SENTINEL).join([*texts.cast(pa.binary()).to_pylist(), b""]).lower()
    )
    start = 0
    while start < len(joined):
        end = _GAP.search(joined, min(start + CHUNK_BYTES, len(joined) - 1)).end()
        yield _WORD.findall(joined, start, end)
        start = end


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Per-bucket log ratios (`gains`) of target probability to corpus probability."""

    ngrams: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        ngrams: HashedNgrams = HashedNgrams(),
        text_column: str = "text",
    ) -> "ImportanceModel":
        """Fit on the n-gram counts of both tables, duplicates included, with add-one smoothing.

        Null texts have no n-grams, and an empty table gives the uniform distribution.
        """
        corpus_counts, target_counts = (
            ngrams.counts(df, text_column) + 1.0 for df in (docs, target)
        )
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(
            ngrams, np.array([math.floor(_UNITS_PER_NAT * math.log(r)) for r in ratios])
        )

    def weigh(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `n_words`, `n_features` and `weight` (the sum of n-gram gains) without a shuffle.

        All three are 0 for a null or empty text, and overwrite existing columns of the same name.
        Texts are never truncated, and each needs about four times its size in memory.
        """

        @single_eval_udf(", ".join(f"{name} long" for name in _METRIC_COLUMNS))
        def compute_metrics(texts: pa.Array) -> pa.Array:
            n_words, n_features, weight = metrics = np.zeros((3, len(texts)), np.int64)
            for n, text_idx, buckets in self.ngrams.of(texts):
                ngram_counts = np.bincount(text_idx, minlength=len(texts))
                n_words += ngram_counts * (n == 1)
                n_features += ngram_counts
                weight += np.bincount(text_idx, self.gains[buckets], len(texts)).astype(
                    np.int64
                )
            return pa.StructArray.from_arrays(list(metrics), _METRIC_COLUMNS)

        use_small_batches(docs.sparkSession)
        return with_fields(docs, compute_metrics(sanitize_text(text_column)))

    def draw(
        self,
        docs: DataFrame,
        share: float,
        min_words: int = 20,
        seed: int = SEED,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's id, `weigh` metrics, noisy `score` and `rank` (null if not sampled).

        Samples the top-scoring fraction `share` of the rows with at least `min_words` words,
        rounded down. Ties go to the smaller id, and duplicate rows get consecutive ranks. A null id
        is replaced by a surrogate key derived from the text. Empty input returns no rows.
        """
        if not 0 <= share <= 1:
            raise ValueError("the share must be from 0 to 1")
        fraction = Fraction(str(share)).limit_denominator(1_000_000)
        key = document_key(id_column, text_column).alias("key")
        texts = docs.select(key, col(text_column).alias("text"))
        # A sort scans its input twice, so materialise to read the texts only once.
        scored = materialise(self.weigh(texts).drop("text")).withColumns(
            {
                "score": col("weight") + _gumbel(seed),
                "eligible": col("n_words") >= min_words,
            }
        )
        ranked = with_running_totals(scored, [desc("score"), "key"], ["eligible"])
        sample_size = floor_div(
            col("group_size") * fraction.numerator, fraction.denominator
        )
        rank = when(col("eligible") & (col("place") <= sample_size), col("place"))
        return ranked.select(
            col("key").alias(id_column), *_METRIC_COLUMNS, "score", rank.alias("rank")
        )

    def resample(
        self,
        docs: DataFrame,
        share: float,
        min_words: int = 20,
        seed: int = SEED,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return the full rows for the ids sampled by `draw`, with each id's best `rank`."""
        key_column = get_unused_column_name(docs, "key")
        rank_column = get_unused_column_name(docs, "rank")
        ranked = self.draw(docs, share, min_words, seed, id_column, text_column)
        ranked = materialise(ranked.select(col(id_column).alias(key_column), "rank"))
        best_ranks = (
            ranked.dropna().groupBy(key_column).agg(F.min("rank").alias(rank_column))
        )
        keyed = docs.withColumn(key_column, document_key(id_column, text_column))
        sampled = spread_join(
            keyed, best_ranks, [key_column], hot=find_hot_keys(ranked, [key_column])
        )
        return sampled.withColumn("rank", col(rank_column)).drop(
            key_column, rank_column
        )

    def save(self, folder: Folder) -> None:
        payload = {"ngrams": asdict(self.ngrams), "gains": self.gains.tolist()}
        (folder / "gains.json").write_document(payload)

    @classmethod
    def load(cls, folder: Folder) -> "ImportanceModel":
        payload = (folder / "gains.json").read_document("the importance model")
        return cls(HashedNgrams(**payload["ngrams"]), np.array(payload["gains"]))


def _gumbel(seed: int) -> Column:
    """Return Gumbel noise in thousandths, from a SHA-256 of `key` that other tools can reproduce."""
    digest = sha2(concat(lit(f"{seed}:"), col("key").cast("string")), 256)
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("long") + 0.5) / 2.0**32
    return floor(-_UNITS_PER_NAT * log(-log(uniform)))
