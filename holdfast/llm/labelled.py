"""Shared classifier utilities: bounded sampling of labelled texts and logistic regression."""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit

from holdfast.functions.draws import seeded_hash
from holdfast.llm.columns import sanitize_text
from holdfast.sources.scratch import materialise

# Largest per-label sample size for which the sampled ids are broadcast.
_MAX_BROADCAST_IDS = 1_000_000
_EXAMPLES_PER_TASK = 3_000


class Examples(NamedTuple):
    """Sampled rows (`key`, `text`, `label`, `weight`) and the label counts before sampling."""

    rows: DataFrame
    negatives: int
    positives: int
    tasks: int

    @property
    def has_both_labels(self) -> bool:
        return self.negatives > 0 and self.positives > 0

    def log_odds(self, prior: float) -> float:
        """Return the baseline log-odds of label 1, smoothed with `prior` as one extra example."""
        return math.log((self.positives + prior) / (self.negatives + 1 - prior))


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_per_label: int,
    id_column: str,
    text_column: str,
    seed: int,
) -> Examples:
    """Sample up to `max_per_label` documents per label by id hash, before shuffling any text.

    A rare label therefore keeps all its rows, and sample weights restore the original label
    distribution. Labels other than 0 and 1, null ids and ids with conflicting labels are ignored.
    Duplicate ids are resolved by taking the minimum text.
    """
    key = col(id_column).cast("long").alias("key")
    label = col(label_column).cast("double")
    valid_labels = materialise(
        labels.where(label.isin(0, 1))
        .select(key, label.alias("label"))
        .groupBy("key")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
        .join(docs.select(key).distinct(), "key", "left_semi")
    )
    counts = {0: 0, 1: 0} | dict(valid_labels.groupBy("label").count().collect())
    label_samples = [
        valid_labels.where(col("label") == value)
        .orderBy(seeded_hash("examples", "key", seed=seed))
        .limit(max_per_label)
        .withColumn("weight", lit(max(count / max_per_label, 1.0)))
        for value, count in counts.items()
    ]
    sampled = reduce(DataFrame.union, label_samples)
    sampled = sampled.hint(
        "broadcast" if max_per_label <= _MAX_BROADCAST_IDS else "merge"
    )
    rows = (
        docs.select(key, sanitize_text(text_column).alias("text"))
        .join(sampled, "key")
        .groupBy("key", "label", "weight")
        .agg(F.min("text").alias("text"))
    )
    sample_size = sum(min(count, max_per_label) for count in counts.values())
    return Examples(
        rows, counts[0], counts[1], max(math.ceil(sample_size / _EXAMPLES_PER_TASK), 1)
    )


def fit_logistic(
    train_df: DataFrame, num_partitions: int, l1_penalty: float, l2_penalty: float = 0.0
) -> tuple[np.ndarray, float]:
    """Fit on `features`, `label` and `weight`, and return the coefficients and intercept.

    Features are not standardised, so a feature's scale controls how strongly it is regularised.
    """
    model = LogisticRegression(
        weightCol="weight",
        regParam=l1_penalty + l2_penalty,
        elasticNetParam=l1_penalty / (l1_penalty + l2_penalty),
        standardization=False,
        tol=1e-5,
    ).fit(train_df.coalesce(num_partitions))
    return model.coefficients.toArray(), model.intercept


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
