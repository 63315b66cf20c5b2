"""DuckDB reference SQL for the survival queries."""

from holdfast.plans.inputs_sql import MEMBERS_CTES, build_risk_ctes

BASELINE_HAZARD_CTES = f"""{build_risk_ctes("members", "customer_id")},
hazards AS (
    SELECT duration, sum(churned) / sum(sum(risk)) OVER (ORDER BY duration DESC) AS hazard
    FROM risks WHERE study_group = 'train' GROUP BY duration),
baseline AS (
    SELECT horizon,
           (SELECT coalesce(sum(hazard), 0) FROM hazards WHERE duration <= horizon)
               AS baseline_hazard
    FROM (SELECT unnest([6, 12, 18]) AS horizon))"""

_RISK_PANEL_CTE = (
    "panel AS (SELECT DISTINCT * FROM survival_backtest WHERE isfinite(risk))"
)
_FORECAST_PANEL_CTE = """
panel AS (
    SELECT DISTINCT *, 1 - curve[7] AS predicted,
           if(churned = 1 AND duration <= 6, 1, 0) AS observed
    FROM survival_backtest WHERE isfinite(curve[7]))"""


def _decile_sql(order_by: str) -> str:
    row_number = (
        f"row_number() OVER (PARTITION BY study_group ORDER BY {order_by}, customer_id)"
    )
    rank_range = "greatest(count(*) OVER (PARTITION BY study_group) - 1, 1)"
    return f"greatest((10 * ({row_number} - 1) + {rank_range} - 1) // {rank_range} - 1, 0)::INT"


def _kaplan_meier_sql(source: str, keys: str) -> str:
    return f"""
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY {keys} ORDER BY duration) AS survival
FROM (SELECT {keys}, duration,
             (sum(count(*)) OVER (PARTITION BY {keys} ORDER BY duration DESC))::BIGINT AS at_risk,
             count(*) FILTER (churned = 1) AS events, count(*) FILTER (churned <> 1) AS censored
      FROM {source} GROUP BY {keys}, duration)"""


def _conditional_survival_sql(
    duration_expr: str, duration_alias: str, horizon: int
) -> str:
    return f"""
WITH {MEMBERS_CTES}, {build_risk_ctes("members", "customer_id")},
timed AS (SELECT customer_id, study_group, churned, risk, {duration_expr} AS t FROM risks WHERE t >= 0),
steps AS (
    SELECT t, sum(hazard) OVER (ORDER BY t) AS so_far
    FROM (SELECT t, sum(churned) / sum(sum(risk)) OVER (ORDER BY t DESC) AS hazard
          FROM timed WHERE study_group = 'train' GROUP BY t))
SELECT customer_id, timed.t AS {duration_alias}, risk,
       exp(-risk * (coalesce(later.so_far, 0) - coalesce(now.so_far, 0))) AS outlook
FROM timed ASOF LEFT JOIN steps now ON timed.t >= now.t
           ASOF LEFT JOIN steps later ON timed.t + {horizon} >= later.t
WHERE churned = 0"""


BILLED_TOTAL = """
if(regexp_full_match(total_charges, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
   AND isfinite(try_cast(total_charges AS DOUBLE)), try_cast(total_charges AS DOUBLE), NULL)"""

RENEWAL_OUTLOOK = _conditional_survival_sql("duration", "tenure", 6)
BILLING_OUTLOOK = _conditional_survival_sql(BILLED_TOTAL, "billed", 500)

COX_RISK = f"""
WITH {MEMBERS_CTES}, {build_risk_ctes("members", "customer_id")}
SELECT customer_id, study_group, risk FROM risks"""

COX_SURVIVAL_CURVE = f"""
WITH {MEMBERS_CTES}, {BASELINE_HAZARD_CTES}
SELECT customer_id, horizon, baseline_hazard, exp(-baseline_hazard * risk) AS survival
FROM risks, baseline"""

KAPLAN_MEIER = f"WITH {MEMBERS_CTES} {_kaplan_meier_sql('members', 'contract')}"

KM_BY_RISK_DECILE = f"""
WITH {_RISK_PANEL_CTE}, banded AS (SELECT *, {_decile_sql("risk")} AS decile FROM panel)
SELECT * EXCLUDE (censored) FROM ({_kaplan_meier_sql("banded", "study_group, decile")})"""

CONCORDANCE_INDEX = f"""
WITH {_RISK_PANEL_CTE}
SELECT a.study_group, count(DISTINCT a.customer_id) AS customers, count(b.risk) AS pairs,
       count(*) FILTER (a.risk > b.risk) AS concordant, count(*) FILTER (a.risk = b.risk) AS tied,
       (concordant + tied / 2) / nullif(pairs, 0) AS c_index
FROM panel a LEFT JOIN panel b ON a.study_group = b.study_group AND a.churned = 1
     AND (b.duration > a.duration OR b.duration = a.duration AND b.churned <> 1)
GROUP BY a.study_group"""

BRIER_AT_HORIZON = f"""
WITH {_FORECAST_PANEL_CTE}
SELECT study_group, count(*) AS customers, sum(observed)::BIGINT AS churned_by_horizon,
       avg(predicted) AS mean_predicted, avg((observed - predicted) ** 2) AS brier
FROM panel GROUP BY study_group"""

CALIBRATION_TABLE = f"""
WITH {_FORECAST_PANEL_CTE}
SELECT study_group, bin, count(*) AS customers, avg(predicted) AS pred_mean,
       avg(observed) AS obs_rate
FROM (SELECT *, {_decile_sql("predicted")} AS bin FROM panel) GROUP BY ALL"""

INTEGRATED_BRIER = """
WITH panel AS (
    SELECT DISTINCT * FROM survival_backtest
    WHERE len(curve) = 73 AND len([s FOR s IN curve IF isfinite(s)]) = 73),
spans AS (
    SELECT study_group, max(duration) - 0.00001::DOUBLE AS latest,
           list(duration::DOUBLE ORDER BY duration) FILTER (churned = 1) AS v
    FROM panel GROUP BY study_group),
raw_times AS (
    SELECT study_group, latest, unnest(v) AS t FROM spans WHERE len(v) < 15
    UNION ALL
    SELECT study_group, latest,
           v[k // 140 + 1] + (v[(k + 139) // 140 + 1] - v[k // 140 + 1]) * (k % 140) / 140
    FROM (SELECT *, (7 + 9 * unnest(range(15))) * (len(v) - 1) AS k FROM spans WHERE len(v) >= 15)),
times AS (SELECT DISTINCT study_group, greatest(least(t, latest), 0) AS eval_time FROM raw_times),
censorings AS (
    SELECT duration AS u, count(*) FILTER (churned <> 1) AS censored,
           sum(count(*)) OVER (ORDER BY duration DESC) - count(*) AS beyond
    FROM panel WHERE study_group = 'train' GROUP BY duration),
errors AS (
    SELECT study_group, eval_time, curve[least(floor(eval_time), 72)::INT + 1] AS s,
           CASE WHEN duration > eval_time THEN (1 - s) ** 2 WHEN churned = 1 THEN s ** 2
               END AS miss,
           (SELECT coalesce(product(1 - censored / (censored + beyond)), 1) FROM censorings
            WHERE censored > 0 AND u <= least(duration, eval_time)) AS observed
    FROM panel JOIN times USING (study_group)),
scores AS (
    SELECT study_group, eval_time, avg(coalesce(miss / nullif(observed, 0), 0)) AS brier
    FROM errors GROUP BY ALL),
strips AS (
    SELECT *, row_number() OVER w AS point,
           (eval_time - lag(eval_time) OVER w) * (brier + lag(brier) OVER w) / 2 AS strip
    FROM scores WINDOW w AS (PARTITION BY study_group ORDER BY eval_time))
SELECT study_group, point::INT AS point, eval_time, brier,
       sum(strip) OVER g / nullif(max(eval_time) OVER g - min(eval_time) OVER g, 0)
           AS integrated_brier
FROM strips WINDOW g AS (PARTITION BY study_group)"""

HORIZON_ROC = f"""
WITH {_RISK_PANEL_CTE},
counts AS (
    SELECT study_group, horizon, risk AS threshold,
           count(*) FILTER (churned = 1 AND duration <= horizon) AS positives,
           count(*) - positives AS negatives
    FROM panel, (SELECT unnest([6, 12, 18]) AS horizon) GROUP BY study_group, horizon, risk),
points AS (
    SELECT study_group, horizon, row_number() OVER w AS point, threshold,
           sum(negatives) OVER w / nullif(sum(negatives) OVER g, 0) AS fpr,
           sum(positives) OVER w / nullif(sum(positives) OVER g, 0) AS tpr
    FROM counts WINDOW g AS (PARTITION BY study_group, horizon), w AS (g ORDER BY threshold DESC)),
strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER w) * (tpr + lag(tpr, 1, 0) OVER w) / 2 AS strip
    FROM points WINDOW w AS (PARTITION BY study_group, horizon ORDER BY point))
SELECT * EXCLUDE (strip), sum(strip) OVER (PARTITION BY study_group, horizon) AS auc FROM strips"""
