"""Queries that fit churn survival models and evaluate their forecasts."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    get,
    inline,
    least,
    lit,
    raise_error,
    size,
    struct,
    transform,
)

from holdfast.functions.numeric import is_finite
from holdfast.functions.text import coerce_number
from holdfast.models import explain, scorecard
from holdfast.models.cox import fit_cox
from holdfast.models.deep_forest import DeepForest
from holdfast.models.features import select_survival_features
from holdfast.models.forest import SurvivalForest
from holdfast.operators import concordance, forecast_quality, survival
from holdfast.operators.preparation import filter_study_groups, targets
from holdfast.plans.inputs import (
    ATTRIBUTE_COLUMNS,
    KEYS,
    Cohort,
    load_churn_model,
    load_survival_cohort,
    load_train_subscribers,
    with_current_baseline,
)
from holdfast.session import run_concurrently
from holdfast.settings import MAX_CURVE_MONTH, REPORT_HORIZONS, TRAIN, VALUE_HORIZON
from holdfast.sources.scratch import materialise
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import publish

_GROUP_KEYS = ["study_group"]
_OUTCOME_COLUMNS = ("duration", "churned")


def cox_fit(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit and save a ridge Cox model of churn, and summarise each feature."""
    cohort = load_survival_cohort(TableCatalog(spark, data_dir), train_only=True)
    fit = fit_cox(cohort.train, select_survival_features(cohort.features))
    with publish(spark, output) as folder:
        cohort.preprocessor.save(folder)
        fit.save(folder / "cox")
    return fit.summary(spark)


def significant_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Cox model and return its significant features, ranked by ascending hazard ratio."""
    cohort = load_survival_cohort(TableCatalog(spark, data_dir), train_only=True)
    return fit_cox(
        cohort.train, select_survival_features(cohort.features)
    ).notable_hazards(spark)


def billing_hazards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a Cox model of churn per dollar billed, and summarise each feature.

    The time scale is total charges, to the cent. Customers with a missing, unparseable or negative
    total are excluded.
    """
    billed = coerce_number("total_charges").alias("duration")
    train = load_train_subscribers(
        TableCatalog(spark, data_dir),
        *_GROUP_KEYS,
        targets()[0],
        billed,
        *ATTRIBUTE_COLUMNS,
    )
    cohort = Cohort.of(train)
    fit = fit_cox(
        cohort.train.where("duration >= 0"), select_survival_features(cohort.features)
    )
    with publish(spark, output) as folder:
        cohort.preprocessor.save(folder)
        fit.save(folder / "cox")
    return fit.summary(spark)


def cox_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each subscriber's relative churn hazard with the stored model."""
    tables = TableCatalog(spark, data_dir)
    return tables.distinct(
        "subscribers", "study_group", load_churn_model(tables).risk().alias("risk")
    )


def cox_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each subscriber's survival at 6, 12 and 18 months with the stored model."""
    tables = TableCatalog(spark, data_dir)
    model = with_current_baseline(load_churn_model(tables), tables)
    points = [
        struct(
            lit(horizon).alias("horizon"),
            lit(model.baseline.at(horizon)).alias("baseline_hazard"),
            model.survival(horizon, col("risk")).alias("survival"),
        )
        for horizon in REPORT_HORIZONS
    ]
    risks = tables.distinct("subscribers", model.risk().alias("risk"))
    return risks.select("customer_id", inline(array(*points)))


def renewal_outlook(
    spark: SparkSession, data_dir: str, months: int = VALUE_HORIZON
) -> DataFrame:
    """Predict each active subscriber's conditional survival `months` past their current tenure."""
    tenure = targets()[1]
    return _predict_conditional_survival(
        TableCatalog(spark, data_dir), tenure, months
    ).withColumnRenamed("duration", "tenure")


def billing_outlook(
    spark: SparkSession, data_dir: str, dollars: float = 500
) -> DataFrame:
    """Predict each active subscriber's conditional survival over the next `dollars` billed.

    The time scale is total charges, so nearly every customer has a distinct duration.
    """
    billed = coerce_number("total_charges").alias("duration")
    predictions = _predict_conditional_survival(
        TableCatalog(spark, data_dir), billed, dollars
    )
    return predictions.withColumnRenamed("duration", "billed")


def _predict_conditional_survival(
    tables: TableCatalog, duration: Column, horizon: float
) -> DataFrame:
    """Predict conditional survival for active subscribers with the stored model.

    The baseline hazard is estimated from the training split, using `duration` as the time scale.
    """
    columns = (
        *_GROUP_KEYS,
        targets()[0],
        duration,
        load_churn_model(tables).risk().alias("risk"),
    )
    customers = materialise(
        tables.distinct("subscribers", *columns).where("duration >= 0")
    )
    baseline = survival.compute_baseline_hazard(filter_study_groups(customers, TRAIN))
    active_customers = customers.where("churned = 0").select(
        "customer_id", "duration", "risk"
    )
    return survival.with_conditional_survival(active_customers, baseline, horizon)


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival per contract type, treating active customers as censored."""
    customers = TableCatalog(spark, data_dir).distinct(
        "subscribers", "contract", *targets()
    )
    return survival.kaplan_meier(customers, ["contract"])


def survival_forest_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a survival forest, and score every subscriber with the reloaded model."""
    cohort = load_survival_cohort(TableCatalog(spark, data_dir))
    with publish(spark, output) as folder:
        cohort.preprocessor.save(folder)
        SurvivalForest.fit(
            cohort.train, select_survival_features(cohort.features)
        ).save(folder / "forest")
    return cohort.rows.select(
        *KEYS, SurvivalForest.load(folder / "forest").risk().alias("risk")
    )


def survival_forest_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each subscriber's survival at 6, 12 and 18 months with a survival forest."""
    cohort = load_survival_cohort(TableCatalog(spark, data_dir))
    forest = SurvivalForest.fit(cohort.train, select_survival_features(cohort.features))
    horizons = lit(list(REPORT_HORIZONS))
    points = inline(arrays_zip(horizons, "curve")).alias("horizon", "survival")
    return (
        cohort.rows.withColumn("curve", forest.survival(horizons))
        .select(*KEYS, points)
        .select("customer_id", "horizon", "study_group", "survival")
    )


def deep_forest_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save an unlimited-depth forest, and predict each subscriber's risk and survival."""
    cohort = load_survival_cohort(TableCatalog(spark, data_dir))
    with publish(spark, output) as folder:
        cohort.preprocessor.save(folder)
        DeepForest.fit(cohort.train, select_survival_features(cohort.features)).save(
            folder / "forest"
        )
    scored = DeepForest.load(folder / "forest").predict(cohort.rows, REPORT_HORIZONS)
    survival_columns = (
        get("survival", i).alias(f"survival_{h}") for i, h in enumerate(REPORT_HORIZONS)
    )
    return scored.select(*KEYS, "risk", *survival_columns)


def forest_permutation_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank features by the drop in a survival forest's concordance when each is permuted."""
    cohort = load_survival_cohort(TableCatalog(spark, data_dir), train_only=True)
    forest = SurvivalForest.fit(cohort.train, select_survival_features(cohort.features))
    importances = explain.forest_importances(forest, cohort.train).drop("base_c")
    with publish(spark, output) as folder:
        (folder / "forest_importances").write_csv(importances)
    return importances


def cox_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model term's permutation importance on the current training split."""
    tables = TableCatalog(spark, data_dir)
    train = load_train_subscribers(tables, *targets(), *ATTRIBUTE_COLUMNS)
    return explain.term_importances(load_churn_model(tables), train).drop(
        "importance_rank"
    )


def survival_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a Cox model and a survival forest, and compare them on the val and test splits."""
    cohort = load_survival_cohort(TableCatalog(spark, data_dir))
    fit_args = (cohort.train, select_survival_features(cohort.features))
    cox, forest = run_concurrently(
        spark, partial(fit_cox, *fit_args), partial(SurvivalForest.fit, *fit_args)
    )
    with publish(spark, output) as folder:
        metrics = scorecard.survival_scorecard(cohort.rows, cox.model, forest)
        return (folder / "survival_metrics").write_json(metrics)


def _load_panel(
    spark: SparkSession, data_dir: str, name: str, forecast: Column
) -> DataFrame:
    """Load backtest outcomes and `forecast`, aliased as `name`, for rows where it is finite."""
    return TableCatalog(spark, data_dir).distinct(
        "survival_backtest",
        *_GROUP_KEYS,
        *_OUTCOME_COLUMNS,
        forecast.alias(name),
        where=is_finite(forecast),
    )


def _load_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_panel(spark, data_dir, "risk", col("risk"))


def _load_horizon_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_panel(spark, data_dir, "predicted", 1 - get("curve", VALUE_HORIZON))


def km_by_risk_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival per predicted risk decile to assess model discrimination."""
    return survival.kaplan_meier_by_risk(
        _load_risk_scores(spark, data_dir), _GROUP_KEYS
    ).drop("censored")


def concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Harrell's C and exact pair counts for the backtest risk scores per study group.

    Fails at about four billion customers in a group, where the counts overflow a long.
    `operators.concordance.concordance` returns decimal counts and works at any size.
    """
    overflow_error = raise_error(
        lit("a study group has more pairs than a long can count")
    )
    counts = (
        coalesce(col(name).try_cast("long"), overflow_error).alias(name)
        for name in ("pairs", "concordant", "tied")
    )
    metrics = concordance.concordance(_load_risk_scores(spark, data_dir), _GROUP_KEYS)
    return metrics.select(*_GROUP_KEYS, "customers", *counts, "c_index")


def bootstrap_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Harrell's C for the backtest risk scores, with a 95% CI from 200 resamples."""
    return concordance.bootstrap_concordance(
        _load_risk_scores(spark, data_dir), _GROUP_KEYS
    )


def brier_at_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score of the predicted six-month churn probability."""
    return forecast_quality.brier_score(
        _load_horizon_forecasts(spark, data_dir), _GROUP_KEYS
    )


def calibration_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare predicted and observed six-month churn per prediction decile."""
    calibration = forecast_quality.calibration(
        _load_horizon_forecasts(spark, data_dir), _GROUP_KEYS
    )
    with publish(spark, output) as folder:
        return (folder / "calibration").write_csv(calibration, _GROUP_KEYS)


def integrated_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-dependent and integrated censoring-weighted Brier scores for backtest curves."""
    # The NaN check evaluates to null if the curve contains a null, so those rows are dropped too.
    is_complete = (
        (size("curve") == MAX_CURVE_MONTH + 1)
        & is_finite(array_min("curve"), array_max("curve"))
        & ~array_contains("curve", math.nan)
    )
    tables = TableCatalog(spark, data_dir)
    load_backtest = partial(
        tables.distinct,
        "survival_backtest",
        *_GROUP_KEYS,
        *_OUTCOME_COLUMNS,
        where=is_complete,
    )

    def get_survival_at(times: Column) -> Column:
        return transform(
            times,
            lambda time: get("curve", least(time, lit(MAX_CURVE_MONTH)).cast("int")),
        )

    return forecast_quality.integrated_brier(
        load_backtest("curve"), get_survival_at, outcomes=load_backtest()
    )


def horizon_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC curves and AUC of backtest risk scores for churn within 6, 12 and 18 months."""
    return forecast_quality.horizon_roc(_load_risk_scores(spark, data_dir), _GROUP_KEYS)
