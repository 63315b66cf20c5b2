"""Test MinHash signatures and near-duplicate classes against exact all-pairs Jaccard similarity."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import darts, near_duplicates
from holdfast.llm.components import connected_components, local_connected_components
from holdfast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from holdfast.llm.prefix_filter import build_prefix_index
from holdfast.llm.words import Words
from tests.llm import brute_force, made_up
from tests.llm.made_up import EDGE_CASE_TEXTS, apply_random_edits, make_prose

WEIGHTED_TEXTS = [
    make_prose(1, 9) + " ho hum" * repeats for repeats in (0, 3, 4, 10, 60)
] + ["", "a b"]


def shingles(texts: list[str], weighting: str = "log") -> darts.WeightedSets:
    return darts.shingles(Words.of(pa.array(texts)), 5, weighting)


def test_similarities_are_weighted_jaccard():
    sets = [brute_force.shingle_weights(text) for text in WEIGHTED_TEXTS]
    expected = [
        [brute_force.similarity(first, second) for second in sets] for first in sets
    ]
    assert darts.pairwise_jaccard(shingles(WEIGHTED_TEXTS)) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize("weighting", darts.WEIGHTINGS)
def test_signature_match_rate_approximates_jaccard(weighting):
    sets = shingles(
        [
            *WEIGHTED_TEXTS,
            make_prose(2, 9_000),
            apply_random_edits(make_prose(2, 9_000), 1, 300),
        ],
        weighting,
    )
    signatures = darts.minhash_signatures(sets, 4_000, seed=1)
    match_rate = (signatures[:, None] == signatures).mean(axis=2)
    assert match_rate == pytest.approx(darts.pairwise_jaccard(sets), abs=0.03)


def test_signatures_are_independent_of_batching():
    batched = darts.minhash_signatures(shingles(WEIGHTED_TEXTS), 125, seed=1)
    unbatched = [
        darts.minhash_signatures(shingles([text]), 125, seed=1)[0]
        for text in WEIGHTED_TEXTS
    ]
    assert (batched == unbatched).all()


def overlapping_texts() -> dict[int, str]:
    """Build a large cluster near the threshold, a chain of edits, and texts sharing a passage."""
    texts = [
        apply_random_edits(make_prose(1, 200), seed, seed % 7) for seed in range(260)
    ]
    for step in range(25):
        texts.append(
            apply_random_edits(texts[-1] if step else make_prose(2, 200), step, 3)
        )
    texts += [
        f"{make_prose(3, 70)} {make_prose(seed, 10 + seed % 9)}"
        for seed in range(100, 160)
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, -100))


def overlapping_text_classes(spark):
    docs = made_up.frame(spark, list(overlapping_texts().items()))
    return near_duplicate_classes(docs, SimilarityConfig(block_bytes=60_000))


def test_prefix_filter_keeps_all_cross_class_edges(spark):
    texts = [*overlapping_texts().values(), *(text * 3 for text in WEIGHTED_TEXTS)]
    rows = [(n % 7, n, n // 2, text) for n, text in enumerate(texts)]
    docs = made_up.frame(spark, rows, "cell long, key long, class long, text string")
    entries = build_prefix_index(docs, SimilarityConfig()).toPandas()
    candidates = entries.merge(entries, on="bucket").query(
        "total_x <= reach_y and total_y <= reach_x"
    )
    candidates = set(zip(candidates.key_x, candidates.key_y, strict=True))
    edges = np.argwhere(darts.pairwise_jaccard(shingles(texts)) >= 0.8)
    assert {(a, b) for a, b in edges if a // 2 != b // 2} <= candidates and len(
        candidates
    ) < 2 * len(edges)


SKEWED_TEXT_GENERATORS = {
    "near_copies": lambda seed: apply_random_edits(
        make_prose(1, 200), seed, 1 + seed % 6
    ),
    "boilerplate": lambda seed: f"{make_prose(2, 100)} {make_prose(seed + 10, 25)}",
}


@pytest.mark.parametrize("crowd", SKEWED_TEXT_GENERATORS)
def test_work_scales_linearly_on_skewed_data(spark, monkeypatch, crowd):
    row_counts = Counter()
    original_links = near_duplicates._links
    original_join = near_duplicates.spread_join

    def links_spy(cells, *args):
        row_counts["text copies", size] += cells.distinct().count()
        return original_links(cells, *args)

    def join_spy(*args):
        row_counts["join rows", size] += original_join(*args).count()
        return original_join(*args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    monkeypatch.setattr(near_duplicates, "spread_join", join_spy)
    for size in (2_000, 4_000):
        texts = [SKEWED_TEXT_GENERATORS[crowd](seed) for seed in range(size)]
        docs = made_up.frame(spark, list(enumerate(texts)))
        result = near_duplicate_classes(docs).orderBy("doc_id")
    assert all(
        row_counts[metric, 4_000] <= 2.3 * row_counts[metric, 2_000]
        for metric, _ in row_counts
    )
    edges = np.nonzero(darts.pairwise_jaccard(shingles(texts)) >= 0.8 - 1e-12)
    assert list(result.toPandas().class_id) == list(
        local_connected_components(np.arange(size), *edges)
    )


def deduplicated_docs(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, apply_random_edits(EDGE_CASE_TEXTS[-1], 1, 500)),
        (21, "ONE "),
    ]
    rows += [(30, make_prose(1))] * 3 + [
        (31, "b"),
        (31, "a"),
        (None, make_prose(1)),
        *[(None, "c")] * 2,
    ]
    return drop_near_duplicates(
        made_up.with_clashing_columns(made_up.frame(spark, rows))
    )


def chain_and_star() -> list[tuple[int, int]]:
    chain = random.Random(1).sample(range(100), 100)
    return [
        *zip(chain, chain[1:], strict=False),
        *((500, n) for n in range(200, 400)),
        (7, 7),
    ]


def components(spark):
    return connected_components(
        made_up.frame(spark, chain_and_star(), "a long, b long")
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="unknown weighting"):
        SimilarityConfig(weighting="heavy")
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
