"""Test repeated span removal via the compacted graph against brute-force window lookups."""

import random

import pytest

from holdfast.llm.repeated_spans import remove_repeated_spans
from tests.llm import made_up
from tests.llm.made_up import EDGE_CASE_TEXTS, apply_random_edits, make_prose


def overlapping_span_texts() -> dict[int, str]:
    """Build texts whose graph paths intersect, branch, cycle and end partway along other paths."""
    rng = random.Random(5)
    passage = make_prose(1, 150).split()
    texts = [
        " ".join(rng.choices("ab", [9, 1], k=rng.randint(0, 90))) for _ in range(60)
    ]
    texts += ["x y z " * rng.randint(1, 30) for _ in range(10)]
    texts += [
        apply_random_edits(" ".join(passage), seed, seed % 4) for seed in range(40)
    ]
    for seed in range(100, 190):
        start = rng.randrange(130)
        excerpt = "\t".join(passage[start : start + rng.choice([19, 20, 21, 60])])
        texts.append(
            f"{make_prose(seed, seed % 3 * 9)}\n{excerpt} {make_prose(-seed, seed % 2 * 7)}"
        )
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


def span_removal_case(window: int):
    def remove_spans(spark, _):
        rows = list(overlapping_span_texts().items())[::-1]
        return remove_repeated_spans(made_up.frame(spark, rows), window)

    return pytest.param((remove_spans, "empty_tables"), window, id=str(window))


PASSAGE = make_prose(7, 20)


def deduplicate_edge_case_spans(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"é {EDGE_CASE_TEXTS[-1]}"),
        *[(30, PASSAGE)] * 3,
    ]
    rows += [
        (31, f" a\n{PASSAGE}\t\tb  c\n"),
        (31, make_prose(8)),
        (None, f"{PASSAGE} z"),
        (None, None),
    ]
    return remove_repeated_spans(
        made_up.with_clashing_columns(made_up.frame(spark, rows))
    )


def test_plan_has_one_file_scan_and_one_udf_evaluation(spark, tiny_tables, capsys):
    result = remove_repeated_spans(
        spark.read.parquet(f"{tiny_tables}/documents.parquet")
    )
    changed = result.where("n_removed > 0")
    changed.collect()
    changed.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
