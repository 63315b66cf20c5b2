"""Queries that run each corpus operator on a full table in a data directory and summarize it."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from holdfast.llm.decontamination import decontaminate
from holdfast.llm.importance import HashedNgrams, ImportanceModel
from holdfast.llm.mixing import plan_mix
from holdfast.llm.near_duplicates import near_duplicate_classes
from holdfast.llm.packing import pack_sequences
from holdfast.llm.quality_rules import Cascade
from holdfast.llm.repeated_spans import remove_repeated_spans
from holdfast.llm.rule_ensemble import RuleEnsemble
from holdfast.llm.similar_vectors import link_similar_vectors
from holdfast.llm.token_store import read_tokens, write_tokens
from holdfast.llm.tokens import Encoder
from holdfast.llm.toxicity import ToxicityModel
from holdfast.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, is_thin_page
from holdfast.llm.words import normalize_whitespace
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import publish

# Minimum scores for classifying a text as high quality or as toxic.
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

# Weights cycled across sources, the budget as a multiple of the corpus size, and the epoch limit.
MIX_PARAMS = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}

TOKENIZER_FILE = "byte_bpe_50k.json"
# End-of-document token ids for packed sequences and for the token store.
PACKED_END_ID = 0
STORED_END_ID = 2

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Features and parameters for importance sampling, with the benchmark as the target distribution.
TARGET_NGRAMS = HashedNgrams(longest=1, buckets=10_000)
SAMPLING_PARAMS = {"share": 0.1, "min_words": 20, "seed": 2024}

_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the quality rule cascade."""
    docs = _texts(spark, data_dir)
    results = Cascade.plan(docs).apply(docs, counts=_BASE_COUNTS)
    failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    passed = col("kept") & ~failed
    return results.select(
        "doc_id", *_BASE_COUNTS, failed.alias("base_failed"), passed.alias("kept")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of the labels."""
    docs = _texts(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = RuleEnsemble.fit(
        docs, TableCatalog(spark, data_dir).raw("labels").where(~held_out)
    )
    return _predictions(model.score(docs), held_out, QUALITY_THRESHOLD)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether deduplication retains it."""
    return near_duplicate_classes(_texts(spark, data_dir)).select(
        "doc_id", "class_id", "kept"
    )


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count at cosine similarity >= 0.9 and connected component."""
    linked = link_similar_vectors(TableCatalog(spark, data_dir).raw("embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def span_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeats and a digest of the remainder."""
    digest = sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    deduplicated = remove_repeated_spans(_texts(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, and its source's target."""
    mix_plan = plan_mix(TableCatalog(spark, data_dir).raw("documents"), **MIX_PARAMS)
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each packed document piece and a checksum of its token ids."""
    sequences = pack_sequences(
        _texts(spark, data_dir), load_encoder(PACKED_END_ID, tokenizer)
    )
    return with_piece_digests(sequences).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of the labels."""
    scored = toxicity_model(spark, data_dir).score(_texts(spark, data_dir))
    return _predictions(scored, _in_fold(0, of=5), TOXICITY_THRESHOLD)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back and summarize each document."""
    with publish(spark, output) as path:
        write_tokens(
            _texts(spark, data_dir), path, load_encoder(STORED_END_ID, tokenizer)
        )
    return read_tokens(path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict: a URL rule's, or a block if its template has mostly bad pages."""
    verdicts = filter_urls(
        TableCatalog(spark, data_dir).raw("pages"), URL_RULES, is_thin_page("html")
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark, and rank if in the 10% sample."""
    docs = _texts(spark, data_dir)
    target = TableCatalog(spark, data_dir).raw("benchmark")
    sampled = ImportanceModel.fit(docs, target, TARGET_NGRAMS).draw(
        docs, **SAMPLING_PARAMS
    )
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's contaminated words and the benchmark items they match."""
    cleaned = decontaminate(
        _texts(spark, data_dir), TableCatalog(spark, data_dir).raw("benchmark")
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in `data_dir`, excluding the 20% holdout."""
    labels = TableCatalog(spark, data_dir).raw("labels").where(~_in_fold(0, of=5))
    return ToxicityModel.fit(_texts(spark, data_dir), labels)


def load_encoder(end_id: int, tokenizer: str | None = None) -> Encoder:
    """Create an encoder from the `tokenizer` path, or from the default file in `TOKENIZER_DIR`."""
    return Encoder(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), end_id
    )


def with_piece_digests(sequences: DataFrame) -> DataFrame:
    """Represent each sequence as a single document piece at offset 0, with a token checksum."""
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "ids",
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableCatalog(spark, data_dir).raw("documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
