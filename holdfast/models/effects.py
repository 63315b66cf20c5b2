"""Average treatment effect of an offer on churn, adjusted for selection bias.

Each case gets a doubly robust effect estimate (Robins, Rotnitzky and Zhao 1994) from cross-fitted
models. The mean over any subgroup is consistent if either the propensity model or the outcome model
is correctly specified, and the sample variance gives its standard error (Chernozhukov et al. 2018).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    sqrt,
    stddev,
    when,
)

from holdfast.functions.numeric import clip
from holdfast.models.features import Feature, feature_array, treatment_features
from holdfast.models.logistic import fit_logistics
from holdfast.models.training import random_fold, training_set
from holdfast.operators.reshaping import stack_variants
from holdfast.session import run_concurrently
from holdfast.settings import PROPENSITY_BOUNDS

# Minimum number of cases per treatment arm required to report an effect.
MIN_CASES = 5
_Z_95 = 1.96
_FOLDS = 3
_INVERSE_PENALTY = 1.0


def with_case_effects(cases: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Add the unclipped `propensity` and `case_effect` to imputed cases with both outcomes.

    A positive effect means reduced churn. `cases` is scanned several times.
    """
    with_folds = cases.select("*", random_fold("effects", _FOLDS))
    outcome_features = treatment_features(features, interactions=True)

    def predict_out_of_fold(label: str, inputs: Sequence[Feature]) -> Column:
        with training_set(with_folds, inputs, label, "fold") as data:
            [models] = fit_logistics(
                data, label, len(inputs), [_INVERSE_PENALTY], _FOLDS
            ).values()
        return coalesce(
            *(when(col("fold") == n, m.chance()) for n, m in enumerate(models))
        )

    propensity, churn_probability = run_concurrently(
        cases.sparkSession,
        lambda: predict_out_of_fold("treated", features),
        lambda: predict_out_of_fold("churned", outcome_features),
    )
    scored = with_folds.withColumn("x", feature_array(features)).withColumn(
        "propensity", propensity
    )
    for arm in (0, 1):
        scored = scored.withColumn("x", feature_array(outcome_features, treated=arm))
        scored = scored.withColumn(f"m{arm}", churn_probability)

    e = clip("propensity", *PROPENSITY_BOUNDS)
    m0, m1, churned = (col(name) for name in ("m0", "m1", "churned"))
    ipw_residual = when(col("treated") == 1, (m1 - churned) / e).otherwise(
        (churned - m0) / (1 - e)
    )
    return scored.select(
        *cases.columns, "propensity", (m0 - m1 + ipw_residual).alias("case_effect")
    )


def subgroup_effects(
    cases: DataFrame, dimensions: Mapping[str, Column | str]
) -> DataFrame:
    """Return the raw effect and adjusted effect (with 95% CI) per `dimension` and `subgroup`."""
    treated = col("treated") == 1
    churned = col("churned")
    has_min_cases = least(count_if(treated), count_if(~treated)) >= MIN_CASES
    effect = avg("case_effect")
    std_error = stddev("case_effect") / sqrt(count("*"))
    metrics = {
        "raw_effect": avg(when(~treated, churned)) - avg(when(treated, churned)),
        "effect": effect,
        "se": std_error,
        "effect_lower": effect - _Z_95 * std_error,
        "effect_upper": effect + _Z_95 * std_error,
    }
    return (
        cases.select("*", stack_variants("dimension", "subgroup", dimensions))
        .groupBy("dimension", "subgroup")
        .agg(
            count("*").alias("customers"),
            count_if(treated).alias("treated_customers"),
            *(
                when(has_min_cases, metric).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )
