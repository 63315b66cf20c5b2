"""DuckDB reference SQL for the customer lifetime value queries."""

from holdfast.plans.inputs_sql import IMPUTED_CTES, build_histogram_ctes
from holdfast.plans.survival_sql import BASELINE_HAZARD_CTES

_FORECASTS_CTE = """
forecasts AS (
    SELECT DISTINCT customer_id, study_group, actual_clv, predicted_clv,
           actual_clv - predicted_clv AS residual
    FROM clv_scores WHERE isfinite(actual_clv) AND isfinite(predicted_clv))"""

_QUADRANTS_CTES = """
panel AS (
    SELECT DISTINCT customer_id, study_group, churned, if(isfinite(risk), risk, NULL) AS risk,
           CASE WHEN isfinite(curve[7]) AND isfinite(monthly_charges)
                THEN least(greatest(curve[7], 0.01), 0.99) * monthly_charges * 6 END AS clv
    FROM survival_backtest),
quadrants AS (
    SELECT *, CASE WHEN risk IS NULL OR clv IS NULL THEN 'Uncategorized'
                   WHEN clv >= median(clv) OVER g
                   THEN if(risk > median(risk) OVER g, 'At-Risk High-Value', 'Stable Value')
                   ELSE if(risk > median(risk) OVER g, 'High-Risk Low-Value', 'Safe Low-Value')
              END AS segment
    FROM panel WINDOW g AS (PARTITION BY study_group))"""

CLV_TARGET = f"""
WITH {IMPUTED_CTES}, {BASELINE_HAZARD_CTES}
SELECT customer_id, filled.study_group,
       least(greatest(exp(-baseline_hazard * risk), 0.01), 0.99) AS survival,
       survival * filled.monthly_charges * 6 AS clv
FROM risks JOIN filled USING (customer_id), baseline WHERE horizon = 6"""

CLV_REGRESSION_METRICS = f"""
WITH {_FORECASTS_CTE}
SELECT study_group, count(*) AS customers, avg(abs(residual)) AS mae,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN min(actual_clv) = max(actual_clv) THEN if(mae = 0, 1, 0)
            ELSE 1 - avg(residual ** 2) / var_pop(actual_clv) END AS r2,
       avg(abs(residual) / greatest(abs(actual_clv), pow(2, -52))) AS mape,
       avg(actual_clv) AS mean_actual, avg(predicted_clv) AS mean_predicted
FROM forecasts GROUP BY study_group"""

CLV_RESIDUALS = f"WITH {_FORECASTS_CTE} SELECT * FROM forecasts"

CLV_HISTOGRAMS = f"""
WITH {_FORECASTS_CTE},
points AS (
    SELECT study_group, unnest(['actual', 'predicted', 'residual']) AS series,
           unnest([actual_clv, predicted_clv, residual]) AS x
    FROM forecasts),
{build_histogram_ctes("50")}
SELECT * FROM histogram"""

RISK_VALUE_QUADRANTS = (
    f"WITH {_QUADRANTS_CTES} SELECT * EXCLUDE (churned) FROM quadrants"
)

QUADRANT_SUMMARY = f"""
WITH {_QUADRANTS_CTES}
SELECT study_group, segment, count(*) AS customers, avg(clv) AS mean_clv,
       avg(if(churned = 1, 1, 0)) AS churn_rate
FROM quadrants GROUP BY ALL"""
