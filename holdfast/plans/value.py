"""Customer lifetime value (CLV) modelling, forecast evaluation and segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from holdfast.functions.numeric import finite_or_null, is_finite
from holdfast.models.boosting import Bagging
from holdfast.models.cox import fit_cox
from holdfast.models.explain import partial_dependence
from holdfast.models.features import Feature, select_survival_features
from holdfast.models.preprocessor import Imputer
from holdfast.models.tree_growth import Boosting
from holdfast.models.value import VALUE_BOOSTING, ValueModel, with_value_target
from holdfast.operators import valuation
from holdfast.operators.preparation import filter_study_groups
from holdfast.plans import inputs
from holdfast.plans.inputs import ATTRIBUTE_COLUMNS, KEYS, Cohort
from holdfast.session import run_concurrently
from holdfast.settings import TEST, VALUE_HORIZON
from holdfast.sources.scratch import materialise
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import publish

# Features shown in the CLV partial dependence plots.
PARTIAL_DEPENDENCE_FEATURES = (
    Feature("senior_citizen"),
    Feature("tech_support", "Yes"),
    Feature("contract", "Two year"),
)
_GROUP_KEYS = ["study_group"]
_CHARGES_COLUMN = "monthly_charges"
_FORECAST_COLUMNS = (*KEYS, "actual_clv", "predicted_clv")


def clv_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's six-month CLV from the saved churn model and monthly charges."""
    tables = TableCatalog(spark, data_dir)
    cox_model, imputer = run_concurrently(
        spark,
        lambda: inputs.with_current_baseline(inputs.load_churn_model(tables), tables),
        lambda: Imputer.fit(
            inputs.load_train_subscribers(tables, _CHARGES_COLUMN),
            [_CHARGES_COLUMN],
            [],
        ),
    )
    scored = tables.distinct(
        "subscribers", *_GROUP_KEYS, _CHARGES_COLUMN, cox_model.risk().alias("cox_risk")
    )
    targets = with_value_target(imputer.fill(scored), cox_model)
    return targets.select(*KEYS, "survival", col("actual_clv").alias("clv"))


def clv_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Boosting | Bagging = VALUE_BOOSTING,
) -> DataFrame:
    """Train and save a six-month CLV model, then score every subscriber."""
    tables = TableCatalog(spark, data_dir)
    cox_model = inputs.with_current_baseline(inputs.load_churn_model(tables), tables)
    risk = cox_model.risk().alias("cox_risk")
    cohort = Cohort.of(
        tables.distinct("subscribers", *_GROUP_KEYS, *ATTRIBUTE_COLUMNS, risk)
    )
    model = ValueModel.fit(
        with_value_target(cohort.train, cox_model), cohort.features, settings
    )
    with publish(spark, output) as folder:
        cohort.preprocessor.save(folder)
        model.save(folder / "value_model")
        predictions = model.predict(with_value_target(cohort.rows, cox_model))
        return (folder / "predictions").write_table(
            predictions.select(*_FORECAST_COLUMNS), _GROUP_KEYS
        )


def clv_partial_dependence(
    spark: SparkSession, data_dir: str, settings: Boosting | Bagging = VALUE_BOOSTING
) -> DataFrame:
    """Compute test-set CLV partial dependence on senior status, support and two-year contracts."""
    cohort = inputs.load_survival_cohort(TableCatalog(spark, data_dir))
    cox_model = fit_cox(cohort.train, select_survival_features(cohort.features)).model
    train = with_value_target(
        cohort.train.withColumn("cox_risk", cox_model.risk()), cox_model
    )
    model = ValueModel.fit(train, cohort.features, settings)
    return partial_dependence(
        model, filter_study_groups(cohort.rows, TEST), PARTIAL_DEPENDENCE_FEATURES
    )


def _load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = TableCatalog(spark, data_dir).raw("clv_scores")
    return (
        scores.where(is_finite("actual_clv", "predicted_clv"))
        .select(*_FORECAST_COLUMNS)
        .distinct()
    )


def clv_regression_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save regression metrics for the input CLV forecasts against billed amounts."""
    metrics = valuation.forecast_errors(_load_forecasts(spark, data_dir), _GROUP_KEYS)
    with publish(spark, output) as folder:
        return (folder / "value_metrics").write_json(metrics)


def clv_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's actual CLV, predicted CLV and residual."""
    return valuation.with_residuals(_load_forecasts(spark, data_dir))


def clv_histograms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the residuals and return histograms of actual CLV, predicted CLV and residuals."""
    with publish(spark, output) as folder:
        residuals = (folder / "residuals").write_table(clv_residuals(spark, data_dir))
    return valuation.value_histograms(residuals, _GROUP_KEYS)


def _compute_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    clv = valuation.lifetime_value(
        finite_or_null(get("curve", VALUE_HORIZON)), finite_or_null("monthly_charges")
    )
    backtest = TableCatalog(spark, data_dir).raw("survival_backtest")
    customers = backtest.select(
        *KEYS, "churned", finite_or_null("risk").alias("risk"), clv.alias("clv")
    )
    return valuation.with_quadrants(materialise(customers.distinct()), _GROUP_KEYS)


def risk_value_quadrants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign customers to risk/value quadrants and export CSV per study group for the CRM."""
    quadrants = _compute_quadrants(spark, data_dir).drop("churned")
    with publish(spark, output) as folder:
        (folder / "quadrants").write_csv(quadrants, _GROUP_KEYS)
    return quadrants


def quadrant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, mean CLV and observed churn rate per risk/value quadrant."""
    return valuation.quadrant_summary(_compute_quadrants(spark, data_dir), _GROUP_KEYS)
