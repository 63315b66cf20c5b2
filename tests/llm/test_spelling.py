"""Test spelling variant grouping against all-pairs comparison. All words are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pytest

from holdfast.llm.spelling import group_variants, explode_words, find_near_word_pairs
from tests.compare import collect_rows
from tests.llm import made_up


def make_occurrences_df(spark, counts: dict):
    df = made_up.frame(spark, list(counts.items()), "word string, times int")
    return made_up.with_clashing_columns(
        df.selectExpr("word", "explode(sequence(1, times))")
    )


def dense_counts() -> dict[str, int]:
    """Build counts of 1-9 letter words from a small alphabet, with many near matches and ties."""
    rng = random.Random(3)
    words = {"".join(rng.choices("aabé😀￿", k=rng.randint(1, 9))) for _ in range(1_500)}
    return {word: rng.choice([1, 1, 2, 2, 4, 5, 9, 20]) for word in sorted(words)}


def dense_groups(spark):
    return group_variants(
        make_occurrences_df(spark, dense_counts()), min_length=1, min_count=1
    )


def edge_case_counts() -> dict[str, int]:
    """Build counts covering a variant chain, repeated letters, long words and a shared prefix."""
    chain = {"b" * step + "a" * (9 - step): 3 * 2**step for step in range(10)}
    long_words = {
        "x" * 9_000: 12,
        "x" * 8_999: 6,
        "x" * 8_998 + "y": 3,
        "y" + "x" * 8_999: 7,
    }
    shared_prefix = {
        f"stemme{a}{b}": 3 + (a == b) * 3
        for a in "abcdefghijklmnop"
        for b in "abcdefghijklm"
    }
    return chain | long_words | shared_prefix | {"swapped": 3, "swapepd": 9}


def edge_case_groups(spark):
    ignored = {None: 5, "": 5, "four": 9, "twice": 2}
    return group_variants(make_occurrences_df(spark, edge_case_counts() | ignored))


def test_long_words_require_few_levels(spark, folder):
    words = [("x" * 5_000 + suffix, 3) for suffix in ("", "a", "b", "ab")]
    pairs = find_near_word_pairs(
        made_up.frame(spark, words, "word string, n long"), folder
    )
    assert pairs.count() == 5 and len(list(Path(folder.path).iterdir())) <= 3


def test_explode_words_extracts_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        *enumerate(made_up.EDGE_CASE_TEXTS[:4]),
        *[(9, "ÉCOLE l'Été2x×Y ĀB")] * 2,
        (10, "x" * 70_000),
    ]
    actual = collect_rows(
        explode_words(made_up.with_clashing_columns(made_up.frame(spark, rows)))
    )
    made_up.assert_keeps_other_columns(actual, "word")
    expected = Counter(["one", "x" * 70_000, *["École", "l", "Été", "x×y", "b"] * 2])
    assert Counter(row["word"] for row in actual) == expected


def test_dominance_must_be_greater_than_one(spark):
    with pytest.raises(ValueError, match="dominance"):
        group_variants(make_occurrences_df(spark, {}), dominance=1)
