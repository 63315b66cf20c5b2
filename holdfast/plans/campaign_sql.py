"""DuckDB reference SQL for the campaign queries."""

from holdfast.plans.inputs_sql import (
    ABOVE_MIN_UPLIFT,
    CANDIDATES_CTES,
    CAPPED_UPLIFT_CTES,
    CONTEXT_CTES,
    GREEDY_CTES,
    MEMBERS_CTES,
    OPTIMAL_CTES,
    SCORES_CTES,
    build_budgets_cte,
    build_decile_ctes,
    build_candidates_ctes,
)

_PRICING_COLUMNS = "segment, cost AS treatment_cost, value AS incremental_value"
_OPTIMAL_SELECTION_CTES = (
    f"{CANDIDATES_CTES}, {build_budgets_cte(7500)}, {OPTIMAL_CTES}"
)
_PER_GROUP_CTES = f"{SCORES_CTES}, {build_candidates_ctes(ABOVE_MIN_UPLIFT, 'study_group')}, {build_budgets_cte(7500)}"
_SELECTION_AGGREGATES = """count(*) AS customers, coalesce(sum(cost), 0) AS total_cost,
           coalesce(sum(value), 0) AS gross_value, gross_value - total_cost AS net_value"""
_VERDICT = """CASE WHEN gross_value > 3 * total_cost THEN 'high'
                   WHEN gross_value > total_cost THEN 'profitable' ELSE 'low' END"""

INPUT_COMPATIBILITY = f"""
WITH {SCORES_CTES}, {MEMBERS_CTES},
counts AS (
    SELECT m.study_group, model_name, count(*) AS members,
           count(*) - count(score_id) AS without_score,
           count(score_id) - count(tau_hat) AS bad_score,
           count(*) - count(v.study_group) AS without_clv,
           count(v.study_group) - count(clv) AS bad_clv, count(tau_hat + clv) AS usable,
           (SELECT count(*) FROM valued ANTI JOIN members USING (customer_id)
            WHERE valued.study_group = m.study_group) AS stray_clv
    FROM (SELECT *, unnest(['s_learner', 'dr_learner']) AS model_name FROM members) m
    LEFT JOIN current_scores USING (customer_id, model_name)
    LEFT JOIN valued v USING (customer_id)
    GROUP BY m.study_group, model_name)
SELECT *, CASE WHEN usable = 0 OR without_score > 0 OR bad_clv > 0 THEN 'error'
               WHEN bad_score > 0 OR without_clv > 0 OR stray_clv > 0 THEN 'warning'
               ELSE 'ok' END AS status
FROM counts"""

CUSTOMER_BASE_CHURN = f"WITH {CONTEXT_CTES} SELECT * EXCLUDE (study_group) FROM context"

CAMPAIGN_CANDIDATES = f"""
WITH {CAPPED_UPLIFT_CTES}, {build_candidates_ctes("capped")}
SELECT customer_id, study_group, base_churn, tau AS tau_hat, clv, {_PRICING_COLUMNS},
       value / cost AS bang_per_buck
FROM candidates"""

SEGMENT_GAIN_FOR_BUDGET = f"""
WITH {CAPPED_UPLIFT_CTES}, {build_candidates_ctes("capped")}, {build_budgets_cte(2500)}, {GREEDY_CTES}
SELECT segment, {_SELECTION_AGGREGATES} FROM greedy GROUP BY segment"""

RISK_ADJUSTED_UPLIFT = f"""
WITH {CANDIDATES_CTES},
errors AS (SELECT *, if(tau_se >= 0, tau_se, 0.2 * tau) AS se FROM candidates)
SELECT customer_id, tau, clv, se AS tau_se, coalesce(errors.tau_se < 0, true) AS se_assumed,
       greatest(tau - 0.8416212335729 * se, 0.005) AS tau_conservative,
       tau_conservative * clv AS conservative_value
FROM errors"""

SCENARIO_NET_VALUE = f"""
WITH {CANDIDATES_CTES},
nets AS (
    SELECT customer_id, unnest(['base_case', 'optimistic', 'pessimistic', 'best_case']) AS scenario,
           unnest([1, 1.2, 0.8, if(clv >= top, 1.5, 0)]) * value - cost AS net
    FROM candidates, (SELECT quantile_cont(clv, 0.8) AS top FROM candidates))
SELECT customer_id, scenario, if(abs(net) < 1e-9, 0, net) AS net_value FROM nets"""

GREEDY_SELECT = f"""
WITH {CANDIDATES_CTES}, {build_budgets_cte(7500, 50000)}, {GREEDY_CTES}
SELECT budget::INT AS budget, customer_id, place, {_PRICING_COLUMNS}, running_cost FROM greedy"""

FAIR_SELECT = f"""
WITH {_PER_GROUP_CTES}, {GREEDY_CTES}
SELECT study_group, customer_id, {_PRICING_COLUMNS}, topped_up FROM fair"""

OPTIMAL_SELECT = f"""
WITH {_OPTIMAL_SELECTION_CTES}
SELECT customer_id, tau, clv, {_PRICING_COLUMNS},
       customer_id IN (SELECT customer_id FROM optimal) AS selected
FROM candidates"""

TOP_CANDIDATES = f"""
WITH {CANDIDATES_CTES}
SELECT customer_id, row_number() OVER (ORDER BY value / cost DESC, customer_id) AS place, segment,
       value AS incremental_value, value / cost AS bang_per_buck
FROM candidates WHERE value > cost QUALIFY place <= 50000"""

BUDGET_SWEEP = f"""
WITH {CANDIDATES_CTES},
steps AS (SELECT step::INT AS step, 200 + 4800 * step / 23 AS budget FROM range(24) t(step)),
asked AS (SELECT 'all' AS audience, budget FROM steps),
{GREEDY_CTES}, {OPTIMAL_CTES},
chosen AS (
    SELECT 'greedy' AS method, budget, segment, cost, value FROM greedy
    UNION ALL SELECT 'optimal', budget, segment, cost, value FROM optimal),
sums AS (
    SELECT method, step, budget, count(cost) AS customers, coalesce(sum(cost), 0) AS total_cost,
           coalesce(sum(value - cost), 0) AS net_value,
           coalesce(sum(value - cost) / sum(cost), 0) AS roi_ratio,
           count(*) FILTER (segment = 'new') AS new_count,
           count(*) FILTER (segment = 'mid') AS mid_count,
           count(*) FILTER (segment = 'long') AS long_count
    FROM (SELECT *, unnest(['greedy', 'optimal']) AS method FROM steps)
    LEFT JOIN chosen USING (method, budget) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY method ORDER BY round(net_value, 6) DESC, step) = 1
          AS is_peak
FROM sums"""

PEAK_BUDGET = f"""
WITH {SCORES_CTES}, {build_candidates_ctes(ABOVE_MIN_UPLIFT, "study_group")},
asked AS (
    SELECT DISTINCT audience, 500 * step::DOUBLE AS budget FROM candidates, range(1, 21) t(step)),
{GREEDY_CTES}, {OPTIMAL_CTES},
chosen AS (
    SELECT 'greedy' AS method, audience, budget, value - cost AS net FROM greedy
    UNION ALL SELECT 'optimal', audience, budget, value - cost FROM optimal)
SELECT audience AS study_group, method, budget, count(net) AS customers,
       coalesce(sum(net), 0) AS net_value, budget = 10000 AS at_edge
FROM (SELECT *, unnest(['greedy', 'optimal']) AS method FROM asked)
LEFT JOIN chosen USING (method, audience, budget) GROUP BY audience, method, budget
QUALIFY row_number() OVER (
    PARTITION BY audience, method ORDER BY round(net_value, 6) DESC, budget) = 1"""

SCENARIO_ANALYSIS = f"""
WITH {CANDIDATES_CTES},
changed AS (
    SELECT scenario, customer_id, tau * uplift AS tau, candidates.tau * uplift * clv AS value,
           cost * price AS cost
    FROM candidates,
         (VALUES ('base_case', 1, 1), ('optimistic_uplift', 1.2, 1), ('pessimistic_uplift', 0.8, 1),
                 ('high_cost', 1, 1.5), ('best_case_segment', 1, 1)) s(scenario, uplift, price)
    WHERE scenario <> 'best_case_segment'
       OR clv >= (SELECT quantile_cont(clv, 0.8) FROM candidates)),
marked AS (
    SELECT *, value > cost AND sum(cost) OVER (
        PARTITION BY scenario ORDER BY value / cost DESC, customer_id) <= 7500 AS chosen
    FROM changed)
SELECT scenario, count(*) FILTER (chosen) AS customers,
       coalesce(sum(value - cost) FILTER (chosen), 0) AS net_value,
       coalesce(net_value / sum(cost) FILTER (chosen), 0) AS roi_ratio,
       avg(tau) AS avg_uplift, avg(value) AS avg_incremental_value
FROM marked GROUP BY scenario"""

METHOD_COMPARISON = f"""
WITH {_OPTIMAL_SELECTION_CTES}, {GREEDY_CTES}
SELECT *, if(customers = 0, 0, net_value / total_cost) AS roi_ratio,
       if(customers = 0, 0, gross_value / total_cost) AS value_per_dollar,
       if(customers = 0, 0, total_cost / customers) AS cost_per_customer,
       method = 'optimal' AS is_optimal
FROM (SELECT 'greedy' AS method, {_SELECTION_AGGREGATES} FROM fair
      UNION ALL SELECT 'optimal', {_SELECTION_AGGREGATES} FROM optimal)"""

CAMPAIGN_REPORT = f"""
WITH {_OPTIMAL_SELECTION_CTES}, {GREEDY_CTES}
SELECT pool.customers AS candidates, pool.gross_value AS pool_value,
       7500 > pool_value / 0.15 AS budget_oversized, 0.2 * pool_value AS suggested_budget,
       g.customers AS greedy_customers, g.net_value AS greedy_net,
       o.customers AS optimal_customers, o.net_value AS optimal_net,
       round(optimal_net - greedy_net, 2) AS net_diff, 100 * o.total_cost / 7500 AS budget_used_pct,
       ranges.*
FROM (SELECT {_SELECTION_AGGREGATES} FROM candidates) pool, (SELECT {_SELECTION_AGGREGATES} FROM fair) g,
     (SELECT {_SELECTION_AGGREGATES} FROM optimal) o,
     (SELECT coalesce(min(clv), 0) AS min_clv, coalesce(max(clv), 0) AS max_clv,
             coalesce(min(value), 0) AS min_value, coalesce(max(value), 0) AS max_value
      FROM fair) ranges"""

SEGMENT_DEEP_DIVE = f"""
WITH {_OPTIMAL_SELECTION_CTES}
SELECT segment, count(*) AS customers, avg(clv) AS avg_clv, avg(tau) AS avg_uplift,
       sum(cost) AS total_cost, sum(value) AS total_value,
       total_value / total_cost AS value_per_dollar,
       count(*) / sum(count(*)) OVER () AS customer_share,
       sum(cost) / sum(sum(cost)) OVER () AS spend_share
FROM optimal GROUP BY segment"""

CRM_EXPORT = f"""
WITH {_OPTIMAL_SELECTION_CTES}
SELECT customer_id, clv, tau AS tau_hat, value AS incremental_value, cost AS treatment_cost,
       segment, 'target' AS treatment_recommendation,
       dense_rank() OVER (ORDER BY value / cost DESC) AS priority_score,
       (row_number() OVER (PARTITION BY segment ORDER BY value / cost DESC, customer_id) + 9) // 10
           AS segment_page
FROM optimal"""

SPEND_GAIN_CURVE = f"""
WITH {_OPTIMAL_SELECTION_CTES},
curve AS (
    SELECT *, row_number() OVER w AS place, sum(cost) OVER w AS spent, sum(value) OVER w AS gained
    FROM candidates WINDOW w AS (ORDER BY value / cost DESC, customer_id))
SELECT customer_id, place, spent / sum(cost) OVER () AS cost_share,
       gained / nullif(sum(value) OVER (), 0) AS value_share,
       row_number() OVER (ORDER BY abs(spent - total_cost), place) = 1 AS is_cutoff
FROM curve, (SELECT {_SELECTION_AGGREGATES} FROM optimal)"""

POPULATION_GAIN_CURVE = f"""
WITH {SCORES_CTES}, {MEMBERS_CTES},
population AS (
    SELECT customer_id, coalesce(tau * clv, 0) AS value
    FROM members LEFT JOIN scored USING (customer_id))
SELECT place, 100 * place / n AS population_pct, 100 * gained / size AS captured_pct,
       100 * place * mean / size AS random_pct, place = least(n, 1500) AS is_cutoff
FROM (SELECT row_number() OVER w AS place, sum(value) OVER w AS gained
      FROM population WINDOW w AS (ORDER BY value DESC, customer_id)),
     (SELECT count(*) AS n, sum(abs(value)) AS size, avg(value) AS mean FROM population)
WHERE size > 0 AND (is_cutoff OR (place - 1) % if(n <= 2000, 1, n // 1999) = 0)"""

CAMPAIGN_KPIS = f"""
WITH {_OPTIMAL_SELECTION_CTES}
SELECT customers, 0 - total_cost AS invested, gross_value AS gross_return, net_value AS net_profit,
       if(customers = 0, 0, gross_value / total_cost) AS value_per_dollar,
       if(customers = 0, 0, total_cost / customers) AS avg_cost, {_VERDICT} AS verdict,
       primary_segment,
       printf('Target %d customers, led by segment %s, for an expected net profit of $%.2f.',
              customers, coalesce(primary_segment, 'none'), net_value) AS recommendation
FROM (SELECT {_SELECTION_AGGREGATES},
             (SELECT segment FROM optimal GROUP BY segment ORDER BY count(*) DESC, segment LIMIT 1)
                 AS primary_segment
      FROM optimal)"""

ROI_BRIDGE = f"""
WITH {_PER_GROUP_CTES}, {OPTIMAL_CTES}
SELECT study_group, unnest(['invested', 'gross_return', 'net_profit']) AS step,
       unnest([-total_cost, gross_value, net_value]) AS amount, {_VERDICT} AS verdict
FROM (SELECT study_group, {_SELECTION_AGGREGATES} FROM optimal GROUP BY study_group)"""

FIXED_SELECTION_WHATIF = f"""
WITH {_OPTIMAL_SELECTION_CTES}
SELECT scenario, count(*) AS customers, uplift * sum(value) - price * 5 * count(*) AS net_profit
FROM optimal, (VALUES ('base_case', 1, 1), ('optimistic', 1.2, 1), ('pessimistic', 0.8, 1),
                      ('high_cost', 1, 1.5)) s(scenario, uplift, price)
GROUP BY scenario, uplift, price"""

UPLIFT_DECILE_PROFILE = f"""
WITH {CANDIDATES_CTES}, {build_decile_ctes("candidates", "tau", "audience")}
SELECT decile, count(*) AS customers, avg(tau) AS avg_uplift, avg(clv) AS avg_clv,
       avg(value) AS avg_incremental_value
FROM binned GROUP BY decile"""

# Enumerate every combination of offer counts for the two more expensive segments,
# then allocate the remaining budget to the cheapest.
BEST_NET_AT_LIST_PRICES = f"""
WITH {CANDIDATES_CTES},
listed AS (
    SELECT customer_id, segment, floor(value)
           - CASE segment WHEN 'new' THEN 9.99 WHEN 'mid' THEN 7.99 WHEN 'long' THEN 4.99 END AS net
    FROM candidates WHERE isfinite(value)),
counts AS (
    SELECT segment, count(net) OVER best AS n, coalesce(sum(net) OVER best, 0) AS net
    FROM (SELECT unnest(['new', 'mid', 'long']) AS segment)
    LEFT JOIN (FROM listed WHERE net > 0) USING (segment)
    WINDOW best AS (PARTITION BY segment ORDER BY net DESC, customer_id)),
plans AS (
    SELECT a.net + b.net AS net, 'long' AS segment,
           least((750000 - 999 * a.n - 799 * b.n) // 499,
                 (SELECT max(n) FROM counts WHERE segment = 'long')) AS n
    FROM counts a, counts b
    WHERE a.segment = 'new' AND b.segment = 'mid' AND 999 * a.n + 799 * b.n <= 750000)
SELECT max(plans.net + counts.net) AS campaign_net FROM plans JOIN counts USING (segment, n)"""
