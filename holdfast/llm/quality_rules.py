"""Quality rules as a short-circuit cascade, ordered by rejection rate per unit cost.

Evaluation stops at the first rule that rejects a document, so the order affects the run time and
the rejection reason, but never which documents are kept.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get

from holdfast.llm.arrays import text_chunks, text_slices
from holdfast.llm.columns import sanitize_text, with_fields
from holdfast.llm.stages import single_eval_udf, use_small_batches
from holdfast.llm.text_statistics import (
    TextStatistics,
    subset_statistics,
    without_cached_counts,
)
from holdfast.settings import SEED

# A document's failed rules are stored as a bitmask in a signed long.
_MAX_RULES = 63


class Rule(NamedTuple):
    """A named predicate that returns a rejection mask for a batch of texts."""

    name: str
    rejects: Callable[[TextStatistics], np.ndarray]


# Rules for prose in any space-delimited language, based on Rae et al. 2021.
PROSE_RULES = (
    Rule("few_words", lambda t: t.n_words < 50),
    Rule("repeated_phrases", lambda t: 2 * t.n_repeat_words > t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > t.n_lines),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("short_words", lambda t: t.word_chars < 3 * t.n_words),
    Rule("long_words", lambda t: t.word_chars > 12 * t.n_words),
    Rule("words_without_letters", lambda t: 5 * t.n_letter_words < 4 * t.n_words),
    Rule("capitals", lambda t: 2 * t.n_capitals > t.n_letters),
    Rule("digits", lambda t: 4 * t.n_digits > t.word_chars),
    Rule("bullet_lines", lambda t: 10 * t.n_bullet_lines > 9 * t.n_lines),
    Rule("broken_characters", lambda t: 50 * t.n_broken_chars > t.word_chars),
)


class Step(NamedTuple):
    """A rule, its cost in seconds per document, and its rejection rate on documents reaching it."""

    rule: Rule
    cost: float
    rejection: float


@dataclass(frozen=True)
class Cascade:
    """Quality rules in execution order."""

    steps: tuple[Step, ...]

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule] = PROSE_RULES,
        sample_rows: int = 2_000,
        text_column: str = "text",
        seed: int = SEED,
    ) -> "Cascade":
        """Order the rules by profiling them on the executors over about `sample_rows` documents.

        If there are no documents, the given order is preserved.
        """
        if not 0 < len(rules) <= _MAX_RULES:
            raise ValueError(f"a cascade has 1 to {_MAX_RULES} rules")
        fraction = min(1.0, sample_rows / max(docs.count(), 1))
        sample = docs.sample(fraction, seed).select(
            sanitize_text(text_column).alias("text")
        )
        profile = _profile_rules(sample, rules).collect()
        doc_counts = {row.failed: row.documents for row in profile}
        seconds = sum((np.array(row.seconds) for row in profile), np.zeros(len(rules)))
        return cls.ordered(
            rules, (seconds / max(sum(doc_counts.values()), 1)).tolist(), doc_counts
        )

    @classmethod
    def ordered(
        cls,
        rules: Sequence[Rule],
        costs: Sequence[float],
        doc_counts: Mapping[int, int],
    ) -> "Cascade":
        """Order the rules greedily by remaining documents rejected per unit cost.

        `doc_counts` maps each bitmask of failed rules (bit n for rule n) to its count in the
        sample. A rule made redundant by an earlier one therefore goes last. Ties go to the cheaper
        rule.
        """
        steps, pending = [], list(range(len(rules)))
        while pending:
            rejected = {
                n: sum(c for f, c in doc_counts.items() if f >> n & 1) for n in pending
            }
            best = max(
                pending, key=lambda n: (rejected[n] / max(costs[n], 1e-12), -costs[n])
            )
            rejection_rate = rejected[best] / max(sum(doc_counts.values()), 1)
            steps.append(Step(rules[best], costs[best], rejection_rate))
            doc_counts = {f: c for f, c in doc_counts.items() if not f >> best & 1}
            pending.remove(best)
        return cls(tuple(steps))

    def judgement(self, text: Column, counts: Sequence[str] = ()) -> Column:
        """Return a struct of the text's `counts` and `rejected_by`, its first failed rule or null."""
        field_names = [*counts, "rejected_by"]

        @single_eval_udf(
            "".join(f"{name} long, " for name in counts) + "rejected_by string"
        )
        def run_cascade(texts: pa.Array) -> pa.Array:
            metrics = np.zeros((len(counts), len(texts)), np.int64)
            reasons = np.full(len(texts), None)
            for rows in text_slices(texts):
                stats = TextStatistics(texts[rows])
                for values, name in zip(metrics, counts, strict=True):
                    values[rows] = getattr(stats, name)
                reasons[rows] = self.reasons(texts[rows], stats)
            return pa.StructArray.from_arrays(
                [*metrics, pa.array(reasons, pa.string())], field_names
            )

        return run_cascade(text)

    def reasons(
        self, texts: pa.Array, cached_stats: TextStatistics | None = None
    ) -> np.ndarray:
        """Return the name of each text's first failed rule, or None. Runs on executors."""
        reasons = np.full(len(texts), None)
        active = np.arange(len(texts))
        stats = cached_stats or TextStatistics(texts)
        for rule, _, _ in self.steps:
            rejected = rule.rejects(stats)
            if rejected.any():
                reasons[active[rejected]] = rule.name
                active = active[~rejected]
                stats = subset_statistics(stats, np.flatnonzero(~rejected))
            if len(active) == 0:
                break
        return reasons

    def apply(
        self, docs: DataFrame, text_column: str = "text", counts: Sequence[str] = ()
    ) -> DataFrame:
        """Add `rejected_by` and `kept` to every row, without a shuffle.

        `counts` names attributes of `TextStatistics` to add as well, which the rules then reuse.

        Each text is evaluated independently and in full, so duplicate rows get the same result. A
        null text is treated as empty, which the default rules reject as `few_words`. A long text
        needs about 25 times its size in memory. Empty input returns no rows, and output columns
        overwrite existing columns of the same name.
        """
        use_small_batches(docs.sparkSession)
        evaluated = with_fields(
            docs, self.judgement(sanitize_text(text_column), counts)
        )
        return evaluated.withColumn("kept", col("rejected_by").isNull())


def _profile_rules(sample: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the `documents` count and per-rule `seconds` for each bitmask of `failed` rules.

    Timings exclude word and line splitting, which happens once regardless of rule order.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            failure_masks = np.zeros(len(chunk), np.int64)
            seconds = []
            stats = TextStatistics(chunk["text"])
            for i, rule in enumerate(rules):
                rule.rejects(stats)
                start_time = time.thread_time()
                rejected = rule.rejects(without_cached_counts(stats))
                seconds.append((time.thread_time() - start_time) / len(chunk))
                failure_masks |= rejected.astype(np.int64) << i
            yield pa.record_batch(
                {"failed": failure_masks, "seconds": [seconds] * len(chunk)}
            )

    seconds = array(*(F.sum(get("seconds", i)) for i in range(len(rules))))
    profiled = sample.mapInArrow(profile_batches, "failed long, seconds array<double>")
    return profiled.groupBy("failed").agg(
        count("*").alias("documents"), seconds.alias("seconds")
    )
