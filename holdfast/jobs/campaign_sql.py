"""DuckDB reference SQL for the campaign job's output."""

from holdfast.plans.inputs_sql import (
    CAPPED_UPLIFT_CTES,
    OPTIMAL_CTES,
    build_budgets_cte,
    build_candidates_ctes,
)

OPTIMAL_TARGETS = f"""
WITH {CAPPED_UPLIFT_CTES}, {build_candidates_ctes("capped", "study_group")}, {build_budgets_cte(7500, 50000)}, {OPTIMAL_CTES}
SELECT study_group, budget::INT AS budget, customer_id, clv, tau AS tau_hat,
       value AS incremental_value, segment, cost AS treatment_cost
FROM optimal"""
