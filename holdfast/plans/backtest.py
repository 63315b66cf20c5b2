"""Backtest plans that simulate treatment effects and evaluate uplift scores against them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from holdfast.functions.numeric import is_finite
from holdfast.operators import diagnostics, labelling, uplift_quality
from holdfast.operators.scores import SCORE_COLUMNS, model_scores
from holdfast.plans.inputs import KEYS, load_context_inputs
from holdfast.sources.scratch import materialise
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import publish

_GROUP_KEYS = ["study_group"]
_MEASURE_COLUMNS = (*SCORE_COLUMNS.values(), "true_uplift", "clv")


def backtest_treatment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label 35% of each study group's subscribers as treated, using confounded assignment."""
    customers = labelling.with_market(
        load_context_inputs(TableCatalog(spark, data_dir))
    )
    return labelling.with_treatment(customers, _GROUP_KEYS).select(
        *KEYS, "competition", "noise", "score", "treated"
    )


def backtest_effect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each subscriber with a proxy CLV and a simulated ground-truth uplift."""
    subscribers = labelling.without_negative_tenure(
        load_context_inputs(TableCatalog(spark, data_dir))
    )
    return labelling.with_effect(
        labelling.with_market(materialise(subscribers)), _GROUP_KEYS
    ).select(*KEYS, "competition", "proxy_clv", "tier_effect", "true_uplift")


def backtest_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each subscriber's churn outcome from their treatment, base churn and true uplift."""
    panel = labelling.backtest_panel(
        materialise(load_context_inputs(TableCatalog(spark, data_dir))), _GROUP_KEYS
    )
    return panel.select(*KEYS, "treated", "base_churn", "true_uplift", "churned")


def _load_panel(
    spark: SparkSession, data_dir: str, usable: Column, *columns: str
) -> DataFrame:
    panel = TableCatalog(spark, data_dir).raw("uplift_backtest")
    return panel.where(usable).select(*KEYS, *columns).distinct()


def _load_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load panel rows where both model scores, true uplift and CLV are finite."""
    return _load_panel(spark, data_dir, is_finite(*_MEASURE_COLUMNS), *_MEASURE_COLUMNS)


def effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise true uplift per study group and flag weak effect sizes."""
    panel = _load_panel(
        spark, data_dir, is_finite("true_uplift"), "treated", "churned", "true_uplift"
    )
    return diagnostics.effect_summary(panel, _GROUP_KEYS)


def propensity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the propensity score overlap (positivity) assumption per study group."""
    panel = _load_panel(spark, data_dir, is_finite("propensity"), "propensity")
    return diagnostics.propensity_overlap(panel, by=_GROUP_KEYS)


def signal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each learner's scores for signal using observed treatment and outcomes only."""
    is_valid = is_finite(*SCORE_COLUMNS.values()) & expr(
        "treated IN (0, 1) AND churned IN (0, 1) AND propensity > 0 AND propensity < 1"
    )
    columns = ("treated", "churned", "propensity", *SCORE_COLUMNS.values())
    learners = {name: col(score_col) for name, score_col in SCORE_COLUMNS.items()}
    return diagnostics.signal_check(
        materialise(_load_panel(spark, data_dir, is_valid, *columns)),
        learners,
        _GROUP_KEYS,
    )


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each model's predicted uplift and of the propensity score."""
    panel = _load_panel(
        spark, data_dir, lit(True), "propensity", *SCORE_COLUMNS.values()
    )
    return diagnostics.score_histograms(panel, model_scores(), _GROUP_KEYS)


def uplift_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each model's AUUC and Spearman correlation with true uplift."""
    metrics = uplift_quality.scorecard(
        materialise(_load_complete_cases(spark, data_dir)), model_scores(), _GROUP_KEYS
    )
    with publish(spark, output) as output_dir:
        return (output_dir / "uplift_metrics").write_json(metrics)


def top_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each model's top 20% and the top 20% by true uplift."""
    return uplift_quality.top_overlap(
        _load_complete_cases(spark, data_dir), model_scores(), _GROUP_KEYS
    )


def policy_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare revenue from targeting each model's top 20% with targeting by true uplift."""
    revenue = uplift_quality.policy_revenue(
        _load_complete_cases(spark, data_dir), model_scores(), _GROUP_KEYS
    )
    with publish(spark, output) as output_dir:
        return (output_dir / "revenue_impact").write_json(revenue)


def policy_vs_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's revenue gain over a random targeting baseline."""
    return uplift_quality.policy_vs_random(
        materialise(_load_complete_cases(spark, data_dir)), model_scores(), _GROUP_KEYS
    )


def uplift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue-weighted uplift for each model and the best and worst rankings."""
    return uplift_quality.uplift_curve(
        _load_complete_cases(spark, data_dir), model_scores(), _GROUP_KEYS
    )


def lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of attainable gain by fraction of customers targeted."""
    return uplift_quality.lift_curve(
        _load_complete_cases(spark, data_dir), model_scores(), _GROUP_KEYS
    )


def uplift_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and true uplift by score decile; `trust` is their correlation."""
    return uplift_quality.calibration(
        materialise(_load_complete_cases(spark, data_dir)), model_scores(), _GROUP_KEYS
    )
