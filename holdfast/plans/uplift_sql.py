"""DuckDB reference SQL for the weighted ensemble of stored uplift scores."""

from holdfast.plans.inputs_sql import SCORES_CTES

UPLIFT_ENSEMBLE = f"""
WITH {SCORES_CTES}
SELECT customer_id, s_score, dr_score, 0.3 * s_score + 0.7 * dr_score AS tau_hat FROM learners"""
