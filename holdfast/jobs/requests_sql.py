"""DuckDB reference SQL for the planning requests job's output."""

from holdfast.plans.inputs_sql import (
    GREEDY_CTES,
    MODEL_SCORE,
    MODELS_CTE,
    OPTIMAL_CTES,
    SCORES_CTES,
    build_candidates_ctes,
)

ANSWERED_REQUESTS = f"""
WITH {SCORES_CTES}, {MODELS_CTE},
per_model AS (
    SELECT customer_id, study_group, model_name, clv, {MODEL_SCORE} AS tau
    FROM learners JOIN valued USING (customer_id), models),
{build_candidates_ctes("per_model WHERE tau >= 0.005", "study_group || '/' || model_name")},
requests AS (
    SELECT DISTINCT request_id, study_group, coalesce(model_name, 'ensemble') AS model_name,
           coalesce(budget, 7500) AS budget
    FROM campaign_requests),
accepted AS (
    SELECT request_id, study_group || '/' || model_name AS audience, budget
    FROM requests JOIN models USING (model_name)
    WHERE study_group IN ('train', 'val', 'test') AND isfinite(budget) AND budget > 0),
asked AS (SELECT DISTINCT audience, budget FROM accepted),
{GREEDY_CTES}, {OPTIMAL_CTES},
answers AS (
    SELECT audience, budget, 'complete' AS status, customers, total_cost, net_value FROM optimum
    UNION ALL
    SELECT audience, budget, 'fallback', count(cost), coalesce(sum(cost), 0),
           coalesce(sum(value - cost), 0)
    FROM asked ANTI JOIN optimum USING (audience, budget) LEFT JOIN fair USING (audience, budget)
    GROUP BY audience, budget)
SELECT request_id, coalesce(status, 'rejected') AS status, customers, total_cost, net_value,
       if(customers = 0, 0, net_value / total_cost) AS roi
FROM requests LEFT JOIN (FROM accepted JOIN answers USING (audience, budget)) USING (request_id)"""
