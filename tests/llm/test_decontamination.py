"""Test the suffix automaton and benchmark leak detection against brute-force search."""

import random
from functools import partial

import numpy as np
import pytest

from holdfast.llm.decontamination import DecontaminationConfig, decontaminate
from holdfast.llm.suffix_automaton import SuffixAutomaton
from tests.compare import collect_rows
from tests.llm import brute_force, made_up
from tests.llm.made_up import EDGE_CASE_TEXTS, make_prose

ITEM_SCHEMA = "item_id long, text string"


def random_text(rng: random.Random, max_words: int, alphabet: str = "aabbc") -> str:
    return " ".join(rng.choices(alphabet, k=rng.randint(0, max_words)))


@pytest.mark.parametrize(("window", "coverage"), [(4, 1), (6, 0.6), (1, 1), (50, 1)])
def test_automaton_finds_longest_match_and_all_windows(window, coverage):
    rng = random.Random(window)
    config = DecontaminationConfig(window, coverage)
    for _ in range(150):
        items = [
            (str(item_id), random_text(rng, 12)) for item_id in range(rng.randint(1, 6))
        ]
        tokenized = [(item_id, text.encode().split()) for item_id, text in items]
        automaton = SuffixAutomaton.of(tokenized, config.window_for)
        assert (
            len(automaton.links) <= 2 * sum(len(text.split()) for _, text in items) + 1
        )

        text = f"a {random_text(rng, 40, 'aaabbbccz')}"
        word_ids, letters = automaton.numbered(text.encode().split()), text.replace(
            " ", ""
        )
        haystack = "|".join(item.replace(" ", "") for _, item in items)
        longest_matches = [
            max(
                size for size in range(end + 1) if letters[end - size : end] in haystack
            )
            for end in range(1, len(letters) + 1)
        ]
        assert automaton.stream(word_ids)[1].tolist() == longest_matches

        ends, windows = automaton.find(word_ids)
        sizes = automaton.window_lengths[windows]
        hits = {
            end - offset
            for end, size in zip(ends, sizes, strict=True)
            for offset in range(size)
        }
        expected = brute_force.find_leaks(
            text, brute_force.build_window_index(items, window, coverage)
        )
        assert (hits, sorted(automaton.items_with(windows))) == expected


def edge_case_items() -> list[tuple]:
    """Build synthetic benchmark items with shared prefixes, substrings, duplicates and nulls."""
    items = [(n, f"{make_prose(50, 12)} {make_prose(n, 15)}") for n in range(5, 25)]
    excerpts = [
        (1, make_prose(7, 3)),
        (2, "TICK"),
        (2, "a a a"),
        (None, "One"),
        (30, make_prose(900, 4_000)),
    ]
    return [*items, *excerpts, items[0], (3, None), (4, " ?! "), (31, "é")]


def edge_case_texts() -> list[tuple]:
    texts = [
        make_prose(50, 9),
        make_prose(50, 10),
        f"{make_prose(1)}, {make_prose(7, 15).replace(' ', ' - ')}!",
        "É",
    ]
    texts += [
        make_prose(8, 5),
        " ".join(make_prose(8, 15).split()[5:14]),
        f"{make_prose(50, 12)} {make_prose(9, 1)}",
    ]
    return [*enumerate([*texts, *EDGE_CASE_TEXTS]), *[(None, make_prose(6, 11))] * 300]


def run_decontamination(spark, config: DecontaminationConfig):
    docs = made_up.frame(spark, edge_case_texts()).selectExpr("*", "text AS given")
    items = made_up.with_clashing_columns(
        made_up.frame(spark, edge_case_items(), ITEM_SCHEMA)
    )
    return decontaminate(made_up.with_clashing_columns(docs), items, config)


def assert_removes_all_leaks(outcome, config: DecontaminationConfig) -> None:
    window_index = brute_force.build_window_index(
        edge_case_items(), config.words, config.coverage
    )
    rows = outcome.table.to_pylist()
    made_up.assert_keeps_other_columns(rows, "n_words", "items")
    assert len(rows) == len(edge_case_texts())
    for row in rows:
        words = brute_force.lowercase_words(row["given"])
        hits, items = brute_force.find_leaks(row["given"], window_index)
        assert (row["n_words"], row["n_hit"], row["items"]) == (
            len(words),
            len(hits),
            items,
        )
        span_positions = [
            s["start"] + offset for s in row["spans"] for offset in range(s["length"])
        ]
        assert span_positions == sorted(hits)
        assert brute_force.lowercase_words(row["text"]) == list(
            np.delete(words, span_positions)
        )
        assert hits or row["text"] == row["given"]


MULTI_PASS_LIMITS = DecontaminationConfig(13, 0.4, shard_bytes=700, shards_per_turn=3)


def test_preserves_text_outside_leaked_spans(spark):
    clean = partial(
        decontaminate, made_up.frame(spark, [(1, "Sé:\tTo BE, or\nnot!  Fin ")])
    )
    [row] = collect_rows(
        clean(made_up.frame(spark, [(7, "to be or not")], ITEM_SCHEMA))
    )
    assert (row["text"], row["spans"]) == ("Sé:\t!  Fin ", [{"start": 1, "length": 4}])
    [row] = collect_rows(clean(made_up.frame(spark, [], ITEM_SCHEMA)))
    assert (row["n_words"], row["n_hit"], row["items"]) == (6, 0, [])


def test_texts_are_not_shuffled(spark):
    result = decontaminate(
        made_up.frame(spark, []), made_up.frame(spark, [(1, "a")], ITEM_SCHEMA)
    )
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="coverage"):
        DecontaminationConfig(coverage=0)
    with pytest.raises(ValueError, match="positive"):
        DecontaminationConfig(words=0)
