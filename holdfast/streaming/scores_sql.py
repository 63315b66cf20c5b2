"""DuckDB reference queries for the score streams' final results, computed over the full log."""

from holdfast.plans.inputs_sql import CANDIDATES_CTES, SCORES_CTES

LATEST_SCORES = f"WITH {SCORES_CTES} SELECT * FROM current_scores"

CAMPAIGN_POOL = f"""
WITH {CANDIDATES_CTES}
SELECT segment, count(*) AS customers, sum(cost) AS total_cost, sum(value) AS total_value,
       total_value - total_cost AS net_value
FROM candidates WHERE value > cost GROUP BY segment"""
