"""Common table expressions (CTEs) shared by the reference SQL queries.

The SQL targets DuckDB and is deliberately naive (whole-table windows, all-pairs joins, exhaustive
search) so that it shares no algorithms with the Spark code it validates.
"""

from holdfast.sources.schemas import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    REQUIRED_FIELDS,
    SUBSCRIBER_FIELDS,
)


def render_per_column(template: str, columns, separator: str = ",\n") -> str:
    """Render the template per column, with `{c}` as its name and `{i}` as its 1-based index."""
    return separator.join(
        template.format(c=name, i=i) for i, name in enumerate(columns, 1)
    )


UNION_ALL = "\nUNION ALL "

MEMBERS_CTES = """
members AS (
    SELECT DISTINCT *, greatest(coalesce(tenure, 0), 0) AS duration,
           if(lower(churn) = 'yes', 1, 0) AS churned
    FROM subscribers),
train AS (SELECT * FROM members WHERE study_group = 'train')"""

TRAIN_MEDIAN = "(SELECT median({c}::DOUBLE) FROM train WHERE isfinite({c}::DOUBLE))"
TRAIN_MODE = "(SELECT {c} FROM train WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
_IMPUTED_NUMERIC = "if(isfinite({c}::DOUBLE), {c}::DOUBLE, " + TRAIN_MEDIAN + ") AS {c}"
IMPUTED_CATEGORICAL = "coalesce({c}, " + TRAIN_MODE + ") AS {c}"

IMPUTED_CTES = f"""{MEMBERS_CTES},
filled AS (
    SELECT customer_id, study_group, {render_per_column(_IMPUTED_NUMERIC, NUMERIC_COLUMNS)},
           {render_per_column(IMPUTED_CATEGORICAL, CATEGORICAL_COLUMNS)}
    FROM members)"""

_COLUMN_LEVELS_TEMPLATE = """
    SELECT {i} AS field, '{c}' AS source_column, {c} AS level, '{c}_' || {c} AS feature,
           count(*) AS train_rows
    FROM train WHERE {c} IS NOT NULL GROUP BY {c}"""
LEVELS_CTE = f"levels AS ({render_per_column(_COLUMN_LEVELS_TEMPLATE, CATEGORICAL_COLUMNS, UNION_ALL)})"

CONTEXT_CTES = f"""{IMPUTED_CTES},
context AS (
    SELECT customer_id, study_group,
           if(contract = 'Month-to-month', 1, 0) AS is_monthly,
           (tenure + if(online_security = 'No', 80, 0) + 60 * (1 - is_monthly)) / 200
               AS usage_intensity,
           CASE WHEN monthly_charges < 50 THEN 1.5 WHEN monthly_charges > 80 THEN 0.3
                ELSE 1 END::DOUBLE AS price_elasticity,
           least(greatest(0.05::DOUBLE + if(tenure < 12, 0.02, 0) + 0.03 * is_monthly
                          + 0.01 * (1 - usage_intensity) + 0.02 * price_elasticity, 0.01), 0.3)
               AS base_churn
    FROM filled)"""


def build_risk_ctes(table: str, key: str) -> str:
    """Build `risks`: the rows of `table` with their relative hazard under the stored model."""
    numeric_cases = render_per_column(
        "WHEN '{c}' THEN {c}::DOUBLE", NUMERIC_COLUMNS, " "
    )
    categorical_cases = render_per_column(
        "WHEN '{c}' THEN {c}", CATEGORICAL_COLUMNS, " "
    )
    return f"""
terms AS (
    SELECT {key}, coefficient, train_mean,
           if(category IS NULL, CASE source_column {numeric_cases} END,
              (CASE source_column {categorical_cases} END = category)::DOUBLE) AS x
    FROM {table}, hazard_terms),
risks AS (
    SELECT {table}.*, exp(coalesce(log_risk, 0)) AS risk
    FROM {table} LEFT JOIN (
        SELECT {key}, sum(coefficient * (x - train_mean)) AS log_risk
        FROM terms WHERE isfinite(x) GROUP BY {key}) USING ({key}))"""


_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
DECIMAL_PATTERN = "'-?[0-9]+([.][0-9]+)?'"

CSV_LINES_CTES = f"""
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(csv_line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{20}}') THEN
        [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
         FOR f IN regexp_extract_all(csv_line || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM (SELECT DISTINCT * FROM subscriber_lines)),
lines AS (
    SELECT line_id, file_name, exported_at,
           CASE WHEN coalesce(csv_line, '') = '' THEN 'blank' WHEN fields IS NULL THEN 'malformed'
                WHEN fields[1] = 'customer_id' THEN 'header' ELSE 'ok' END AS status,
           {render_per_column("fields[{i}] AS {c}", SUBSCRIBER_FIELDS)}
    FROM split_lines),
valid_lines AS (
    SELECT * REPLACE (senior_citizen::INT AS senior_citizen, tenure::INT AS tenure,
                      monthly_charges::DOUBLE AS monthly_charges)
    FROM lines
    WHERE senior_citizen IN ('0', '1') AND regexp_full_match(tenure, '[0-9]{{1,9}}')
      AND regexp_full_match(monthly_charges, {DECIMAL_PATTERN}) AND churn IN ('Yes', 'No')
      AND {render_per_column("{c} IS NOT NULL", REQUIRED_FIELDS, " AND ")})"""

SCORES_CTES = """
current_scores AS (
    SELECT customer_id, model_name, score_id, if(isfinite(tau_hat), tau_hat, NULL) AS tau_hat,
           if(isfinite(tau_se), tau_se, NULL) AS tau_se, scored_at
    FROM uplift_scores
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1),
learners AS (
    SELECT customer_id, max(tau_hat) FILTER (model_name = 's_learner') AS s_score,
           max(tau_hat) FILTER (model_name = 'dr_learner') AS dr_score,
           max(tau_se) FILTER (model_name = 'dr_learner') AS tau_se
    FROM current_scores WHERE model_name IN ('s_learner', 'dr_learner') GROUP BY customer_id),
valued AS (
    SELECT DISTINCT customer_id, study_group,
           if(isfinite(predicted_clv), predicted_clv, NULL) AS clv
    FROM clv_scores),
scored AS (
    SELECT customer_id, study_group, dr_score AS tau, tau_se, clv
    FROM learners JOIN valued USING (customer_id) WHERE dr_score IS NOT NULL AND clv IS NOT NULL)"""

MODELS_CTE = (
    "models AS (SELECT unnest(['s_learner', 'dr_learner', 'ensemble']) AS model_name)"
)
MODEL_SCORE = """CASE model_name WHEN 's_learner' THEN s_score WHEN 'dr_learner' THEN dr_score
                 WHEN 'ensemble' THEN 0.3 * s_score + 0.7 * dr_score END"""


def build_candidates_ctes(source: str, audience_expr: str = "'all'") -> str:
    """Build `candidates`: add segment, cost, value and audience to rows with `tau` and `clv`."""
    return f"""
candidates AS (
    SELECT *, {audience_expr} AS audience, tau * clv AS value,
           CASE WHEN clv > 400 THEN 'long' WHEN clv > 200 THEN 'mid' WHEN clv > 0 THEN 'new'
               END AS segment,
           CASE segment WHEN 'new' THEN 10 WHEN 'mid' THEN 8 ELSE 5 END::DOUBLE AS cost
    FROM {source})"""


ABOVE_MIN_UPLIFT = "scored WHERE tau >= 0.005"
CANDIDATES_CTES = f"{SCORES_CTES}, {build_candidates_ctes(ABOVE_MIN_UPLIFT)}"

CAPPED_UPLIFT_CTES = f"""{SCORES_CTES}, {CONTEXT_CTES},
capped AS (
    SELECT customer_id, context.study_group, base_churn, clv,
           least(greatest(scored.tau, 0.005), base_churn) AS tau
    FROM context JOIN scored USING (customer_id))"""


def build_budgets_cte(*budgets) -> str:
    """Build `asked`: the cross product of audiences and the given budgets."""
    return f"""
asked AS (
    SELECT audience, unnest({list(budgets)})::DOUBLE AS budget
    FROM (SELECT DISTINCT audience FROM candidates))"""


# Reads `candidates` and `asked`; defines the `greedy` and `fair` selections. One top-up is enough:
# a non-empty greedy prefix omits at most two segments, and the remaining budget never covers two
# more offers.
GREEDY_CTES = """
queue AS (
    SELECT *, row_number() OVER best AS place, sum(cost) OVER best AS running_cost
    FROM candidates WHERE isfinite(value) AND value > cost
    WINDOW best AS (PARTITION BY audience ORDER BY value / cost DESC, customer_id)),
greedy AS (SELECT * FROM queue JOIN asked USING (audience) WHERE running_cost <= budget),
top_ups AS (
    SELECT * FROM queue q JOIN asked a USING (audience)
    WHERE segment NOT IN (
            SELECT segment FROM greedy g WHERE g.audience = q.audience AND g.budget = a.budget)
      AND cost <= budget - (
            SELECT coalesce(sum(cost), 0) FROM greedy g
            WHERE g.audience = q.audience AND g.budget = a.budget)
    QUALIFY row_number() OVER (PARTITION BY audience, budget ORDER BY place) = 1),
fair AS (
    SELECT *, false AS topped_up FROM greedy UNION ALL SELECT *, true FROM top_ups)"""

# Reads `candidates` and `asked`; defines the `optimum` totals and the `optimal` selection. Tries
# all offer counts for the two most expensive segments and allocates the remaining budget to the
# cheapest.
OPTIMAL_CTES = """
by_segment AS (
    SELECT *, row_number() OVER best AS n, sum(value - cost) OVER best AS net
    FROM candidates WHERE isfinite(value) AND value > cost
    WINDOW best AS (PARTITION BY audience, segment ORDER BY value DESC, customer_id)),
options AS (
    SELECT audience, segment, coalesce(n, 0) AS n, coalesce(net, 0) AS net
    FROM (SELECT DISTINCT audience, unnest(['new', 'mid', 'long']) AS segment FROM asked)
    LEFT JOIN by_segment USING (audience, segment)),
partial_plans AS (
    SELECT audience, budget, a.n AS new_count, b.n AS mid_count, a.net + b.net AS net,
           least(floor((budget - 10 * a.n - 8 * b.n) / 5), most)::BIGINT AS n
    FROM asked
    JOIN (FROM options WHERE segment = 'new') a USING (audience)
    JOIN (FROM options WHERE segment = 'mid') b USING (audience)
    JOIN (SELECT audience, max(n) AS most FROM options WHERE segment = 'long' GROUP BY audience)
        USING (audience)
    WHERE 10 * a.n + 8 * b.n <= budget),
optimum AS (
    SELECT audience, budget, new_count, mid_count, n AS long_count,
           new_count + mid_count + n AS customers,
           (10 * new_count + 8 * mid_count + 5 * n)::DOUBLE AS total_cost,
           p.net + c.net AS net_value
    FROM partial_plans p JOIN (FROM options WHERE segment = 'long') c USING (audience, n)
    QUALIFY row_number() OVER (
        PARTITION BY audience, budget ORDER BY round(net_value, 7) DESC, total_cost) = 1),
optimal AS (
    SELECT budget, by_segment.* FROM by_segment JOIN optimum USING (audience)
    WHERE n <= CASE segment WHEN 'new' THEN new_count WHEN 'mid' THEN mid_count
               ELSE long_count END)"""


def build_decile_ctes(source: str, value: str, keys: str) -> str:
    """Build `binned`: the rows of `source` with the `decile` of `value` per group of `keys`."""
    return f"""
sorted AS (SELECT {keys}, list({value} ORDER BY {value}) AS v FROM {source} GROUP BY ALL),
edges AS (
    SELECT DISTINCT {keys},
           v[tenths // 10 + 1]
           + (v[(tenths + 9) // 10 + 1] - v[tenths // 10 + 1]) * (tenths % 10) / 10 AS edge
    FROM (SELECT *, unnest(range(11)) * (len(v) - 1) AS tenths FROM sorted WHERE v[1] < v[-1])),
binned AS (
    SELECT *, greatest(len([e FOR e IN cuts IF e < {value}]) - 1, 0)::INT AS decile
    FROM {source} JOIN (SELECT {keys}, list(edge) AS cuts FROM edges GROUP BY ALL) USING ({keys}))"""


def build_histogram_ctes(bin_count_expr: str) -> str:
    """Build `histogram` from `points`, which must have `study_group`, `series` and `x`."""
    return f"""
ranges AS (
    SELECT study_group, series, count(*) AS n, avg(x) AS series_mean, {bin_count_expr} AS bins,
           min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM points GROUP BY study_group, series),
counts AS (
    SELECT study_group, series, least(bins - 1, floor(bins * (x - lo) / (hi - lo))) AS bin,
           count(*) AS found
    FROM points JOIN ranges USING (study_group, series) GROUP BY ALL),
histogram AS (
    SELECT study_group, series, bin::INT AS bin, lo + bin * ((hi - lo) / bins) AS bin_lower,
           (hi - lo) / bins AS width, coalesce(found, 0) AS customers,
           customers / (n * width) AS density, series_mean
    FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges)
    LEFT JOIN counts USING (study_group, series, bin))"""
