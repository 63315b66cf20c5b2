"""DuckDB reference queries that compute the customer store's results from its source tables."""

from holdfast.plans.inputs_sql import CSV_LINES_CTES, SCORES_CTES

_JOINED = """
SELECT customer_id, study_group, s_score, dr_score, 0.3 * s_score + 0.7 * dr_score AS tau_hat, clv
FROM learners JOIN valued USING (customer_id)"""

UPLIFT_WITH_VALUE = f"WITH {SCORES_CTES} {_JOINED}"

SCORES_OF_NEWEST_DELIVERY = f"""
WITH {SCORES_CTES}, {CSV_LINES_CTES} {_JOINED}
WHERE customer_id IN (
    SELECT customer_id FROM valid_lines
    WHERE exported_at = (SELECT max(exported_at) FROM subscriber_lines))"""
