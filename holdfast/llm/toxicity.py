"""A toxicity classifier over character n-grams, scaled by naive Bayes (Wang and Manning 2012).

Each feature is 0 if the n-gram is absent, and otherwise its log-count ratio, which measures how
much more likely it is in toxic text than in clean text. Logistic regression on these features
favours n-grams that naive Bayes finds informative without double-counting overlapping ones.
Features encode presence rather than frequency, so a long text does not dilute a few toxic words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    log,
)

from holdfast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    text_chunks,
    text_slices,
)
from holdfast.llm.columns import sanitize_text
from holdfast.llm.labelled import fit_logistic, sample_labelled_examples, logistic
from holdfast.llm.stages import single_eval_udf, use_small_batches
from holdfast.llm.words import is_space
from holdfast.settings import SEED
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import materialise

# Each n-gram is identified by a 64-bit hash whose leading bits select its bucket.
_BUCKET_BITS = 20
# Each character produces several hashes, so chunks are smaller than for word-level processing.
_CHUNK_BYTES = 1 << 16
_WINDOW_CHARACTERS = 2 * _CHUNK_BYTES
_COUNT_BATCHES = 32
# Feature selection thresholds: G-test critical value (p = 0.001) and absolute log-count ratio.
_MIN_TEST_STATISTIC = 10.83
_MIN_RATIO = 0.4
# Prior probability of toxicity: without any labels, text is assumed to be clean.
_PRIOR = 0.1


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sorted n-gram hashes with their log-count ratios and regression weights."""

    lengths: tuple[int, ...]
    intercept: float
    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        per_label: int = 12_000,
        lengths: tuple[int, ...] = (3, 4, 5, 6, 7, 8, 9),
        max_features: int = 1 << 15,
        lasso: float = 0.5,
        ridge: float = 5.0,
        id_column: str = "doc_id",
        text_column: str = "text",
        seed: int = SEED,
    ) -> "ToxicityModel":
        """Train on the full text of up to `per_label` documents per label, where 1 means toxic.

        The model keeps at most `max_features` of the most discriminative n-grams. They are counted
        by hash bucket first, then individually within the selected buckets. If either label is
        missing or no n-gram is selected, every text scores the smoothed positive rate.

        Labels that are null or not 0 or 1 are ignored, as are ids with conflicting labels.
        Duplicate labels count once. A long text needs about 50 MB of memory plus 10 times its size.
        """
        examples = sample_labelled_examples(
            docs, labels, label_column, per_label, id_column, text_column, seed
        )
        empty = np.zeros(0)
        baseline = cls(
            lengths, examples.log_odds(_PRIOR), empty.astype("i8"), empty, empty
        )
        if not examples.has_both_labels:
            return baseline
        use_small_batches(docs.sparkSession)
        train_df = materialise(examples.rows.repartition(examples.tasks))
        class_sizes = dict(train_df.groupBy("label").count().collect())

        # Halve the threshold for buckets, since collisions dilute an informative n-gram's ratio.
        counts = _bucket_counts(train_df, lengths)
        buckets, _ = _select_top_features(
            counts, class_sizes, max_features, _MIN_RATIO / 2
        )
        train_df = materialise(
            train_df.select(
                "label", "weight", _ngrams_in_buckets(buckets, lengths).alias("ngrams")
            )
        )
        exploded = train_df.select(
            explode("ngrams").alias("feature"), "label", lit(1).alias("texts")
        )
        ngrams, ratios = _select_top_features(
            exploded, class_sizes, max_features, _MIN_RATIO
        )
        if len(ngrams) == 0:
            return baseline

        vectorizer = CountVectorizerModel.from_vocabulary(
            list(map(str, ngrams.tolist())), "ngrams", "presence", binary=True
        )
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(ratios), inputCol="presence", outputCol="features"
        )
        terms = train_df.withColumn("ngrams", col("ngrams").cast("array<string>"))
        scaled = scaler.transform(vectorizer.transform(terms)).select(
            "label", "weight", "features"
        )
        n_docs = sum(class_sizes.values())
        weights, intercept = fit_logistic(
            materialise(scaled), examples.tasks, lasso / n_docs, ridge / n_docs
        )
        nonzero = weights != 0
        return cls(
            lengths, intercept, ngrams[nonzero], ratios[nonzero], weights[nonzero]
        )

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a `score` column with the probability of toxicity, without a shuffle.

        The score depends only on the full lowercased text, so duplicate rows get the same score.
        Null or empty text has no n-grams and is scored by the intercept alone. Empty input returns
        no rows, and an existing `score` is replaced. A long text needs 10 times its size in memory.
        """

        @single_eval_udf("double")
        def sum_ngram_weights(texts: pa.Array) -> pa.Array:
            bucket_mask = _bucket_table(_bucket(self.ngrams))
            coefficients = self.ratios * self.weights
            sums = np.zeros(len(texts))
            for rows in text_slices(texts, _CHUNK_BYTES):
                text_idx, ngrams = distinct_ngrams(
                    texts[rows], self.lengths, bucket_mask
                )
                vocab_idx = np.searchsorted(self.ngrams[:-1], ngrams)
                in_vocab = self.ngrams[vocab_idx] == ngrams
                np.add.at(
                    sums[rows], text_idx[in_vocab], coefficients[vocab_idx[in_vocab]]
                )
            return pa.array(sums)

        use_small_batches(docs.sparkSession)
        log_odds = sum_ngram_weights(sanitize_text(text_column)) + self.intercept
        return docs.withColumn("score", logistic(log_odds))

    def save(self, folder: Folder) -> None:
        document = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        (folder / "ngrams.json").write_document(document)

    @classmethod
    def load(cls, folder: Folder) -> "ToxicityModel":
        saved = (folder / "ngrams.json").read_document("the toxicity classifier")
        return cls(
            tuple(saved["lengths"]),
            saved["intercept"],
            np.array(saved["ngrams"], np.int64),
            np.array(saved["ratios"]),
            np.array(saved["weights"]),
        )


def distinct_ngrams(
    texts: pa.Array,
    lengths: tuple[int, ...],
    bucket_mask: np.ndarray | None = None,
    one_per_bucket: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, n-gram hash) pairs as two arrays, filtered by `bucket_mask`.

    Runs on executors. Texts are lowercased and space-padded, and whitespace is mapped to spaces.
    They are scanned in overlapping windows, so only the matches of a long text build up in memory.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    bounds = counts_to_offsets(pc.utf8_length(padded).to_numpy())
    joined = "".join(padded.to_pylist())
    matches = [[] for _ in range(len(texts))]
    for start in range(0, len(joined), _WINDOW_CHARACTERS):
        window = joined[start : start + _WINDOW_CHARACTERS + max(lengths) - 1]
        text_indices = np.flatnonzero(
            (bounds[1:] > start) & (bounds[:-1] < start + len(window))
        )
        for length, ngrams in _ngram_hashes(window, lengths):
            if bucket_mask is None:
                positions = np.arange(len(ngrams))
            else:
                positions = np.flatnonzero(bucket_mask.take(_bucket(ngrams)))
                ngrams = ngrams[positions]
            if one_per_bucket:
                ngrams = ngrams & (-1 << (64 - _BUCKET_BITS))
            slice_starts = np.searchsorted(positions, bounds[text_indices] - start)
            slice_ends = np.searchsorted(
                positions, bounds[text_indices + 1] - start - length + 1
            )
            for text_idx, lo, hi in zip(
                text_indices, slice_starts, slice_ends, strict=True
            ):
                matches[text_idx].append(ngrams[lo:hi])
        # Deduplicate a text's buffered n-grams whenever their count has doubled.
        compacted, *pending = matches[text_indices[0]]
        if start and sum(map(len, pending)) > len(compacted):
            matches[text_indices[0]] = [_distinct([compacted, *pending])]

    distinct = list(map(_distinct, matches))
    return np.repeat(np.arange(len(texts)), list(map(len, distinct))), np.concatenate(
        distinct
    )


def _ngram_hashes(
    text: str, lengths: tuple[int, ...]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the hashes of the n-grams starting at each character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = char_hashes = mix64(
        np.where(is_space(code_points), 0x20, code_points) + GOLDEN_GAMMA
    )
    for length in range(1, max(lengths) + 1):
        if length > 1:
            hashes = hashes[:-1] * GOLDEN_GAMMA + char_hashes[length - 1 :]
        if length in lengths:
            yield length, hashes.view(np.int64)


def _distinct(parts: list[np.ndarray]) -> np.ndarray:
    ngrams = np.concatenate(parts)
    ngrams.sort()
    return np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])


def _bucket(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams.view(np.uint64) >> (64 - _BUCKET_BITS)).view(np.int64)


def _bucket_table(buckets: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << _BUCKET_BITS, bool)
    mask[buckets] = True
    return mask


def _bucket_counts(df: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """Compute per-partition document frequencies (`texts`) by bucket (`feature`) and `label`."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << _BUCKET_BITS, np.int64)
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            text_idx, ngrams = distinct_ngrams(
                chunk["text"], lengths, one_per_bucket=True
            )
            labels = chunk["label"].to_numpy().astype(np.int64)
            np.add.at(counts, 2 * _bucket(ngrams) + labels[text_idx], 1)
        for indices in np.array_split(np.flatnonzero(counts), _COUNT_BATCHES):
            bucket, label = np.divmod(indices, 2)
            yield pa.record_batch(
                {"feature": bucket, "label": label, "texts": counts[indices]}
            )

    return df.mapInArrow(count_buckets, "feature long, label long, texts long")


def _ngrams_in_buckets(buckets: np.ndarray, lengths: tuple[int, ...]) -> Column:
    """Return the distinct n-grams of `text` that hash to the given buckets."""

    @arrow_udf("array<long>")
    def list_ngrams(texts: pa.Array) -> pa.Array:
        bucket_mask = _bucket_table(buckets)
        ngram_lists = []
        for rows in text_slices(texts, _CHUNK_BYTES):
            text_idx, ngrams = distinct_ngrams(texts[rows], lengths, bucket_mask)
            offsets = np.searchsorted(text_idx, np.arange(len(texts[rows]) + 1))
            ngram_lists.append(
                pa.ListArray.from_arrays(offsets.astype(np.int32), ngrams)
            )
        return pa.concat_arrays(ngram_lists)

    return list_ngrams("text")


def _select_top_features(
    counts: DataFrame, class_sizes: dict[int, int], limit: int, min_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by G statistic, sorted by id, and their log-count ratios."""
    total = class_sizes[0] + class_sizes[1]
    clean, toxic = (
        least(
            F.sum(col("texts") * (col("label") == label).cast("int")),
            lit(class_sizes[label]),
        )
        for label in (0, 1)
    )
    features = counts.groupBy("feature").agg(clean.alias("clean"), toxic.alias("toxic"))
    clean, toxic = col("clean"), col("toxic")

    def log_likelihood(doc_freq: Column, n_docs: int) -> Column:
        observed = doc_freq, n_docs - doc_freq
        return sum(
            coalesce(count * log(count / n_docs), lit(0.0)) for count in observed
        )

    per_class_ll = log_likelihood(clean, class_sizes[0]) + log_likelihood(
        toxic, class_sizes[1]
    )
    g_statistic = 2 * (per_class_ll - log_likelihood(clean + toxic, total))
    # Smooth both class rates by the same amount so that an unseen feature favours neither.
    ratio = log(
        (toxic / class_sizes[1] + 2 / total) / (clean / class_sizes[0] + 2 / total)
    )
    top_features = (
        features.select("feature", ratio.alias("ratio"), g_statistic.alias("evidence"))
        .where((col("evidence") >= _MIN_TEST_STATISTIC) & (F.abs("ratio") >= min_ratio))
        .orderBy(desc("evidence"), "feature")
        .limit(limit)
        .toArrow()
        .sort_by("feature")
    )
    return top_features["feature"].to_numpy(), top_features["ratio"].to_numpy()
