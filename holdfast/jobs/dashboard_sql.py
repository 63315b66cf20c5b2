"""DuckDB reference SQL for the dashboard job's output."""

from holdfast.plans.inputs_sql import MEMBERS_CTES, MODEL_SCORE, MODELS_CTE, SCORES_CTES

ENRICHED_CUSTOMERS = f"""
WITH {SCORES_CTES}, {MEMBERS_CTES}, {MODELS_CTE}
SELECT customer_id, model_name, members.study_group, clv, {MODEL_SCORE} AS tau_hat, true_uplift,
       'Generic' AS segment, 5::DOUBLE AS treatment_cost,
       coalesce(clv * tau_hat, 0) AS incremental_value, incremental_value - 5 AS net_value_unit
FROM members LEFT JOIN valued USING (customer_id) LEFT JOIN learners USING (customer_id)
LEFT JOIN (SELECT DISTINCT customer_id, true_uplift FROM uplift_backtest
           WHERE isfinite(true_uplift)) USING (customer_id), models"""
