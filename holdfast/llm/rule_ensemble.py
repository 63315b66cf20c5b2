"""Interpretable text quality classifier based on RuleFit (Friedman and Popescu 2008).

Each path in a shallow decision tree is a conjunction of thresholds on text statistics. L1
regularisation selects a few of these rules, which compile to a single, auditable Spark expression.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, lit, struct

from holdfast.functions.sql import double_sql, double_array_sql
from holdfast.llm.columns import sanitize_text
from holdfast.llm.labelled import fit_logistic, sample_labelled_examples, logistic
from holdfast.llm.stages import use_small_batches
from holdfast.llm.text_statistics import text_statistics
from holdfast.operators.reshaping import get_unused_column_name
from holdfast.settings import SEED
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import materialise

# Features available to rules, as (numerator, optional denominator) counts from `TextStatistics`.
STATISTICS = {
    "words": ("n_words", None),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "broken_share": ("n_broken_chars", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "letter_word_share": ("n_letter_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
}

# Prior probability of good quality: with no labels, texts are assumed to be good.
_PRIOR = 0.9
# Matches a branch in MLlib's tree debug string, where indentation encodes depth.
_BRANCH = re.compile(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE)


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float


type Conjunction = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    rules: dict[Conjunction, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_per_label: int = 25_000,
        num_trees: int = 40,
        max_depth: int = 3,
        l1_penalty: float = 3e-4,
        id_column: str = "doc_id",
        text_column: str = "text",
        seed: int = SEED,
    ) -> "RuleEnsemble":
        """Train on the full text of up to `max_per_label` documents per class (1 means good).

        If either class is missing, the model has no rules and predicts the smoothed positive rate.
        Null labels, labels other than 0 or 1, and ids with conflicting labels are ignored.
        Duplicate labels count once.
        """
        examples = sample_labelled_examples(
            docs, labels, label_column, max_per_label, id_column, text_column, seed
        )
        baseline_model = cls(examples.log_odds(_PRIOR), {})
        if not examples.has_both_labels:
            return baseline_model
        # The forest samples per partition, so partitioning and order must depend only on the data.
        partitioned_df = examples.rows.repartition(
            examples.tasks, "key"
        ).sortWithinPartitions("key")
        train_df = materialise(
            _with_statistics(partitioned_df, "text", "statistics").drop("text")
        )

        forest = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            maxBins=128,
            minInstancesPerNode=3,
            seed=seed,
        )
        statistics = array(*(f"statistics.{name}" for name in STATISTICS))
        forest_model = forest.fit(
            train_df.withColumn("features", array_to_vector(statistics))
        )
        candidates = sorted(set(tree_paths(forest_model.toDebugString)))
        if not candidates:
            return baseline_model

        indicators = expr(
            double_array_sql(
                _rule_indicator_sql(rule, "statistics") for rule in candidates
            )
        )
        patterns = train_df.groupBy(indicators.alias("holds"), "label").agg(
            F.sum("weight").alias("weight")
        )
        patterns = materialise(
            patterns.withColumn("features", array_to_vector(col("holds")))
        )
        weights, intercept = fit_logistic(patterns, examples.tasks, l1_penalty)
        weighted_rules = zip(candidates, weights.tolist(), strict=True)
        return cls(
            intercept, {rule: weight for rule, weight in weighted_rules if weight}
        )

    def log_odds(self, stats_column: str) -> Column:
        """Build the log-odds expression over `stats_column`, a struct of `STATISTICS` features."""
        terms = [double_sql(self.intercept)] + [
            f"{double_sql(weight)} * {_rule_indicator_sql(rule, stats_column)}"
            for rule, weight in self.rules.items()
        ]
        return expr(_sum_sql(terms))

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a `score` column with the probability of good quality, without a shuffle.

        The score depends only on the full text, so duplicate rows get the same score. Null text is
        treated as empty, with all statistics 0. Empty input returns no rows, and an existing
        `score` column is overwritten. A long text needs about 25 times its size in memory.
        """
        stats_column = get_unused_column_name(docs, "statistics")
        stats_df = _with_statistics(docs, text_column, stats_column)
        return stats_df.withColumn("score", logistic(self.log_odds(stats_column))).drop(
            stats_column
        )

    def describe(self) -> list[str]:
        """Return human-readable rules, sorted by descending absolute weight."""
        sorted_rules = sorted(self.rules.items(), key=lambda entry: -abs(entry[1]))
        return [
            f"{weight:+.3f} if "
            + " and ".join("{} {} {:.4g}".format(*cond) for cond in rule)
            for rule, weight in sorted_rules
        ]

    def save(self, folder: Folder) -> None:
        document = {"intercept": self.intercept, "rules": list(self.rules.items())}
        (folder / "rules.json").write_document(document)

    @classmethod
    def load(cls, folder: Folder) -> "RuleEnsemble":
        saved = (folder / "rules.json").read_document("the quality classifier")
        rules = {
            tuple(map(Condition._make, rule)): weight for rule, weight in saved["rules"]
        }
        return cls(saved["intercept"], rules)


def tree_paths(debug_string: str) -> Iterator[Conjunction]:
    """Yield the path conditions of each non-root node, keeping each feature's tightest bounds."""
    names, path = list(STATISTICS), {}
    for indent, feature, comparison, threshold in _BRANCH.findall(debug_string):
        path = {depth: cond for depth, cond in path.items() if depth < len(indent)}
        path[len(indent)] = Condition(names[int(feature)], comparison, float(threshold))
        # A deeper threshold lies within its ancestors' bounds, so the last one is the tightest.
        tightest = {(cond.statistic, cond.comparison): cond for cond in path.values()}
        yield tuple(sorted(tightest.values()))


def _with_statistics(docs: DataFrame, text_column: str, stats_column: str) -> DataFrame:
    """Add `stats_column`, a struct of the `STATISTICS` features."""
    use_small_batches(docs.sparkSession)
    count_names = sorted(
        {name for pair in STATISTICS.values() for name in pair if name}
    )
    counts = col(stats_column)
    ratios = [
        (counts[numer] / (greatest(counts[denom], lit(1)) if denom else 1)).alias(name)
        for name, (numer, denom) in STATISTICS.items()
    ]
    counts_df = docs.withColumn(
        stats_column, text_statistics(sanitize_text(text_column), count_names)
    )
    return counts_df.withColumn(stats_column, struct(*ratios))


def _rule_indicator_sql(rule: Conjunction, stats_column: str) -> str:
    predicates = (
        f"{stats_column}.{name} {op} {double_sql(threshold)}"
        for name, op, threshold in rule
    )
    return f"CAST({' AND '.join(predicates)} AS DOUBLE)"


def _sum_sql(terms: list[str]) -> str:
    """Build a balanced SQL sum, avoiding deep recursion in Spark on hundreds of additions."""
    mid = len(terms) // 2
    return f"({_sum_sql(terms[:mid])} + {_sum_sql(terms[mid:])})" if mid else terms[0]
