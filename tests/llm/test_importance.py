"""Test importance resampling against brute-force n-gram counts for each text."""

from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest

from holdfast.llm import importance
from holdfast.llm.importance import HashedNgrams, ImportanceModel
from tests.compare import collect_rows
from tests.llm import brute_force, made_up
from tests.llm.made_up import EDGE_CASE_TEXTS, make_prose

# Vocabulary of a synthetic target domain; it never occurs in other generated prose.
JARGON = "Quark, gluon; HADRON boson"
TARGET_TEXTS = [
    None,
    "",
    *(f"{make_prose(seed)} {JARGON * 3}" for seed in range(900, 930)),
]


def count_ngrams(texts: list[str], max_n: int) -> list[Counter]:
    counts = [Counter() for _ in texts]
    for _, text_indices, buckets in HashedNgrams(max_n, 1_009).of(pa.array(texts)):
        for text_index, bucket in zip(text_indices, buckets, strict=True):
            counts[text_index][bucket] += 1
    return counts


@pytest.mark.parametrize("longest", [1, 2, 4])
@pytest.mark.parametrize("stretch", [1, 7, 1 << 19])
def test_ngrams_span_chunk_boundaries_but_not_text_boundaries(
    monkeypatch, longest, stretch
):
    monkeypatch.setattr(importance, "CHUNK_BYTES", stretch)
    texts = [*EDGE_CASE_TEXTS[1:-1], "", "A", "b", "ÿ É_É-it's 4x4", make_prose(1), ""]
    expected = [
        Counter(brute_force.ngram_buckets(text, longest, 1_009)) for text in texts
    ]
    assert count_ngrams(texts, longest) == expected


def test_hash_collision_with_sentinel_does_not_end_text(monkeypatch):
    def colliding_crc32(data: bytes, start: int = 0) -> int:
        return crc32(b"\xff" if data == b"twin" else data, start)

    monkeypatch.setattr(importance, "crc32", colliding_crc32)
    assert [counts.total() for counts in count_ngrams(["a twin b", "c"], 2)] == [5, 1]


def corpus() -> dict[int, str | None]:
    texts = [
        f"{make_prose(seed, 15 + seed % 30)} {JARGON * (seed % 8 == 0)}"
        for seed in range(400)
    ]
    return dict(enumerate([*texts, *EDGE_CASE_TEXTS], -3))


def bigram_sample(spark):
    docs = made_up.with_clashing_columns(made_up.frame(spark, list(corpus().items())))
    target = made_up.frame(spark, list(enumerate(TARGET_TEXTS)))
    return ImportanceModel.fit(docs, target, HashedNgrams(2, 5_000)).draw(
        docs, 0.1, seed=7
    )


def resampled(spark):
    rows = [
        (seed, f"{make_prose(seed, 30)} {JARGON * 3 * (seed < 20)}")
        for seed in range(198)
    ]
    docs = made_up.frame(
        spark, [*rows, rows[0], (None, f"{make_prose(1, 30)} {JARGON * 4}")]
    )
    target = made_up.frame(
        spark, [(n, f"{make_prose(n, 30)} {JARGON * 3}") for n in range(198)]
    )
    model = ImportanceModel.fit(docs, target, HashedNgrams(1))
    return model.resample(made_up.with_clashing_columns(docs), 0.11)


def test_breaks_score_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(importance, "_gumbel", lambda seed: 0)
    docs = made_up.frame(spark, [(doc_id, make_prose(1)) for doc_id in (5, 3, 9, 3, 7)])
    sampled = ImportanceModel.fit(docs, made_up.frame(spark, [])).draw(docs, 0.79)
    assert [row.doc_id for row in sampled.dropna().orderBy("rank").collect()] == [
        3,
        3,
        5,
    ]


def test_reloaded_model_gives_same_weights_and_preserves_other_columns(spark, folder):
    docs = made_up.with_clashing_columns(
        made_up.frame(spark, list(enumerate(TARGET_TEXTS)))
    )
    model = ImportanceModel.fit(
        docs, made_up.frame(spark, [(0, JARGON)]), HashedNgrams(3, 77)
    )
    model.save(folder)
    weighted_rows = collect_rows(ImportanceModel.load(folder).weigh(docs))
    assert weighted_rows == collect_rows(model.weigh(docs))
    made_up.assert_keeps_other_columns(weighted_rows, "n_words", "weight")


def test_rejects_invalid_bucket_count():
    with pytest.raises(ValueError, match="buckets"):
        HashedNgrams(buckets=0)
