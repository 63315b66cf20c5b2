"""Tests for the quality rules and the cascade's rule ordering and short-circuiting."""

import time

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.quality_rules import PROSE_RULES, Cascade, Rule, Step
from holdfast.llm.text_statistics import TextStatistics
from tests.llm import made_up
from tests.llm.made_up import EDGE_CASE_TEXTS, make_prose

# For each rule, a deliberately low-quality text that it must reject.
LOW_QUALITY_TEXTS = {
    "few_words": make_prose(1, 49),
    "repeated_phrases": make_prose(1, 30) + " " + make_prose(1, 30),
    "repeated_lines": make_prose(1) + "\nline" * 5,
    "symbols": make_prose(1) + " a#" * 9,
    "short_words": "a b c",
    "long_words": make_prose(1).replace(" ", ""),
    "words_without_letters": make_prose(1) + " -" * 21,
    "capitals": make_prose(1).upper(),
    "digits": make_prose(1).replace(" ", "123 "),
    "bullet_lines": "• " + make_prose(1).replace(" ", "\n- "),
    "broken_characters": make_prose(1).replace("é", "\N{REPLACEMENT CHARACTER}"),
}


@pytest.mark.parametrize("rule", PROSE_RULES, ids=lambda rule: rule.name)
def test_rule_rejects_low_quality_text_and_accepts_prose(rule):
    statistics = TextStatistics(pa.array([LOW_QUALITY_TEXTS[rule.name], make_prose(1)]))
    assert list(rule.rejects(statistics)) == [True, False]


def test_text_statistics_match_worked_example():
    counts = TextStatistics(pa.array(["a b c é#\n\na b c é#\nÜ 12", None]))
    expected = {
        "n_words": 10,
        "word_chars": 13,
        "n_symbols": 2,
        "n_lines": 3,
        "n_dup_lines": 1,
    }
    expected |= {
        "n_repeat_words": 8,
        "n_capitals": 1,
        "n_digits": 2,
        "n_distinct_words": 6,
    }
    assert {name: list(getattr(counts, name)) for name in expected} == {
        name: [count, 0] for name, count in expected.items()
    }


def test_orders_rules_by_marginal_rejection_rate_per_cost():
    rules = [Rule(name, None) for name in ("dear", "cheap", "echo", "rare")]
    # `echo` rejects many documents at low cost, but only those `cheap` has already rejected.
    counts_by_mask = {0b0001: 30, 0b0110: 20, 0b1000: 5, 0: 45}
    steps = Cascade.ordered(rules, [10, 1, 1.5, 1], counts_by_mask).steps
    assert [step.rule.name for step in steps] == ["cheap", "rare", "dear", "echo"]
    assert [step.rejection for step in steps] == pytest.approx(
        [20 / 100, 5 / 80, 30 / 75, 0]
    )


def test_rejected_text_skips_later_rules():
    calls = []

    def record_call(statistics):
        calls.append(list(statistics.n_words))
        return statistics.n_words > 0

    rules = [
        Rule("short", lambda t: t.n_words < 2),
        Rule("any", record_call),
        Rule("never", record_call),
    ]
    cascade = Cascade(tuple(Step(rule, 0, 0) for rule in rules))
    assert list(cascade.reasons(pa.array(["a", "a b c", ""]))) == [
        "short",
        "any",
        "short",
    ]
    assert calls == [[3]]


def test_plan_measures_costs_and_rejection_rates_on_input(spark):
    def slow_predicate(statistics):
        deadline = time.thread_time() + 0.2
        while time.thread_time() < deadline:
            pass
        return statistics.n_words < 8

    rules = [
        Rule("idle", lambda t: np.zeros(len(t.n_words), bool)),
        Rule("slow", slow_predicate),
        Rule("fast", lambda t: t.n_words >= 16),
    ]
    docs = made_up.frame(spark, [(n, make_prose(n, n)) for n in range(20)])
    actual = [
        (step.rule.name, step.rejection) for step in Cascade.plan(docs, rules).steps
    ]
    assert actual == [("fast", 0.2), ("slow", 0.5), ("idle", 0)]
    assert [step.rule for step in Cascade.plan(docs.limit(0), rules).steps] == rules


def filter_edge_case_docs(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    docs = made_up.with_clashing_columns(made_up.frame(spark, rows))
    return Cascade.plan(docs).apply(docs)
