"""DuckDB reference SQL for the uplift evaluation queries."""

from holdfast.plans.inputs_sql import (
    MODEL_SCORE,
    MODELS_CTE,
    build_decile_ctes,
    build_histogram_ctes,
)

_CASES_CTES = f"""{MODELS_CTE},
cases AS (
    SELECT DISTINCT * FROM uplift_backtest
    WHERE isfinite(s_score) AND isfinite(dr_score) AND isfinite(true_uplift) AND isfinite(clv)),
scored AS (SELECT *, {MODEL_SCORE} AS score FROM cases, models)"""


def _build_ranked_ctes(gain_expr: str, oracle_expr: str) -> str:
    """Build the `ranked` CTE and the CTEs it depends on.

    Rows are ranked by each model's score, by `oracle_expr` (best) and by its negation (worst).
    """
    return f"""{_CASES_CTES},
ranked AS (
    SELECT *, {gain_expr} AS g, row_number() OVER w AS place, sum({gain_expr}) OVER w AS reached,
           count(*) OVER whole AS n, sum({gain_expr}) OVER whole AS total
    FROM (FROM scored UNION ALL SELECT *, 'best', {oracle_expr} FROM cases
          UNION ALL SELECT *, 'worst', -({oracle_expr}) FROM cases)
    WINDOW whole AS (PARTITION BY model_name, study_group),
           w AS (whole ORDER BY score DESC, customer_id))"""


def _mean_rank(column: str) -> str:
    partition_by = "PARTITION BY model_name, study_group"
    return f"rank() OVER ({partition_by} ORDER BY {column}) + (count(*) OVER ({partition_by}, {column}) - 1) / 2"


def _correlation_sql(x: str, y: str) -> str:
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL)"


_REVENUE = "true_uplift * clv"
_AREAS_CTE = """
areas AS (
    SELECT model_name, study_group, n, max(abs(g)) AS largest,
           (sum(reached) - (arg_min(reached, place) + max(total)) / 2) / n - max(total) / 2 AS area
    FROM ranked GROUP BY model_name, study_group, n),
auucs AS (
    SELECT own.model_name, study_group, own.n,
           if(own.largest < 1e-8 OR abs(best.area) < 1e-8, 0,
              least(greatest(own.area / best.area, 0), 1)) AS auuc
    FROM areas own JOIN models USING (model_name)
    JOIN (FROM areas WHERE model_name = 'best') best USING (study_group))"""

EFFECT_SUMMARY = """
SELECT study_group, count(*) AS customers, count(*) FILTER (treated = 1) AS treated_customers,
       count(*) FILTER (churned = 1) AS churned_customers,
       100 * avg((true_uplift > 0)::INT) AS positive_pct,
       100 * avg((true_uplift < 0)::INT) AS negative_pct,
       100 * avg((true_uplift = 0)::INT) AS zero_pct,
       min(true_uplift) AS min_uplift, max(true_uplift) AS max_uplift,
       avg(true_uplift) AS mean_uplift, stddev_samp(true_uplift) AS std_uplift,
       if(min_uplift < max_uplift, mean_uplift / std_uplift, NULL) AS effect_size,
       abs(effect_size) < 0.2 AS weak
FROM (SELECT DISTINCT * FROM uplift_backtest WHERE isfinite(true_uplift)) GROUP BY study_group"""

PROPENSITY_OVERLAP = """
SELECT study_group, count(*) AS customers, min(propensity) AS min_propensity,
       max(propensity) AS max_propensity, avg(propensity) AS mean_propensity,
       100 * avg((propensity < 0.05)::INT) AS pct_below,
       100 * avg((propensity > 0.95)::INT) AS pct_above, pct_below + pct_above = 0 AS is_valid
FROM (SELECT DISTINCT * FROM uplift_backtest WHERE isfinite(propensity)) GROUP BY study_group"""

SIGNAL_CHECK = f"""
WITH {MODELS_CTE},
cases AS (
    SELECT *, avg(churned) OVER (PARTITION BY study_group) AS y,
           least(greatest(propensity, 0.05), 0.95) AS p
    FROM (SELECT DISTINCT * FROM uplift_backtest)
    WHERE isfinite(s_score) AND isfinite(dr_score) AND treated IN (0, 1) AND churned IN (0, 1)
      AND propensity > 0 AND propensity < 1),
scored AS (
    SELECT *, {MODEL_SCORE} AS score,
           if(treated = 1, (y - churned) / p, (churned - y) / (1 - p)) AS pseudo
    FROM cases, models WHERE model_name <> 'ensemble')
SELECT model_name, study_group, stddev_pop(score) AS score_std,
       {_correlation_sql("score", "treated")} AS treatment_corr,
       abs(treatment_corr) < 0.05 AS weak_interaction,
       {_correlation_sql("a", "b")} AS pseudo_corr, pseudo_corr < 0.1 AS weak_signal
FROM (SELECT *, {_mean_rank("score")} AS a, {_mean_rank("pseudo")} AS b FROM scored)
GROUP BY model_name, study_group"""

SCORE_HISTOGRAMS = f"""
WITH points AS (
    FROM (SELECT study_group,
                 unnest(['s_learner', 'dr_learner', 'ensemble', 'propensity']) AS series,
                 unnest([s_score, dr_score, 0.3 * s_score + 0.7 * dr_score, propensity]) AS x
          FROM (SELECT DISTINCT * FROM uplift_backtest))
    WHERE isfinite(x)),
{build_histogram_ctes("if(series = 'propensity', 30, least(40, 2 * count(DISTINCT x)))")}
SELECT * EXCLUDE (series_mean) FROM histogram"""

# The Student's t p-value uses the finite series from Abramowitz and Stegun, 26.7.3 and 26.7.4.
UPLIFT_SCORECARD = f"""
WITH {_build_ranked_ctes(_REVENUE, _REVENUE)}, {_AREAS_CTE},
correlations AS (
    SELECT model_name, study_group, round({_correlation_sql("a", "b")}, 14) AS r, count(*) - 2 AS df
    FROM (SELECT *, {_mean_rank("score")} AS a, {_mean_rank("true_uplift")} AS b FROM scored)
    GROUP BY ALL),
terms AS (
    SELECT model_name, study_group,
           pow(1 - r * r, k / 2) * product(if(k < 2, 1, (k - 1) / k))
               OVER (PARTITION BY model_name, study_group ORDER BY k) AS term
    FROM (SELECT *, unnest(range(df % 2, df - 1, 2)) AS k FROM correlations WHERE df > 0)),
chances AS (
    SELECT model_name, study_group, r, df, abs(r) * coalesce(sum(term), 0) AS series,
           1 - if(df % 2 = 0, series, 2 / pi() * (asin(abs(r)) + series)) AS p
    FROM correlations LEFT JOIN terms USING (model_name, study_group)
    GROUP BY model_name, study_group, r, df)
SELECT model_name, study_group, n AS customers, auuc, r AS spearman,
       CASE WHEN df < 1 THEN NULL WHEN p < 1e-12 THEN 0 ELSE p END AS p_value
FROM auucs JOIN chances USING (model_name, study_group)"""

TOP_OVERLAP = f"""
WITH {_build_ranked_ctes("true_uplift", "true_uplift")}, {_AREAS_CTE},
tops AS (FROM ranked WHERE place <= n // 5),
hits AS (
    SELECT model_name, study_group, count(*) AS found FROM tops
    WHERE customer_id IN (SELECT customer_id FROM tops WHERE model_name = 'best') GROUP BY ALL)
SELECT model_name, study_group, n // 5 AS top_size, coalesce(found, 0) AS shared,
       if(top_size = 0, 0, 100 * shared / top_size) AS overlap_pct, auuc
FROM auucs LEFT JOIN hits USING (model_name, study_group)"""

POLICY_REVENUE = f"""
WITH {_build_ranked_ctes(_REVENUE, "true_uplift")},
earnings AS (
    SELECT model_name, study_group, n // 5 AS targeted,
           coalesce(sum(g - 5) FILTER (place <= n // 5), 0) AS revenue
    FROM ranked GROUP BY ALL)
SELECT own.*, best.revenue AS oracle_revenue,
       coalesce(100 * if(best.revenue < 0, best.revenue / nullif(own.revenue, 0),
                         own.revenue / nullif(best.revenue, 0)), 0) AS efficiency_pct
FROM earnings own JOIN models USING (model_name)
JOIN (FROM earnings WHERE model_name = 'best') best USING (study_group)"""

UPLIFT_CURVE = f"""
WITH {_build_ranked_ctes(_REVENUE, _REVENUE)}
SELECT model_name, study_group, place, if(n = 1, 0, (place - 1) / (n - 1)) AS fraction,
       if(abs(total) < 1e-8, NULL, reached / total) AS gain_share
FROM ranked"""

_ATTAINABLE_REVENUE = "clv * greatest(true_uplift, 0)"
LIFT_CURVE = f"""
WITH {_build_ranked_ctes(_ATTAINABLE_REVENUE, _ATTAINABLE_REVENUE)}
SELECT model_name, study_group, place, place / n AS fraction,
       if(total > 0, reached / total, 0) AS lift
FROM ranked WHERE model_name <> 'worst'"""

UPLIFT_CALIBRATION = f"""
WITH {_CASES_CTES}, {build_decile_ctes("scored", "score", "model_name, study_group")},
means AS (
    SELECT model_name, study_group, decile, count(*) AS customers, avg(score) AS mean_score,
           avg(true_uplift) AS mean_true_uplift
    FROM binned GROUP BY ALL)
SELECT * FROM means JOIN (
    SELECT model_name, study_group,
           {_correlation_sql("mean_score", "round(mean_true_uplift, 14)")} AS trust
    FROM means GROUP BY ALL) USING (model_name, study_group)"""
