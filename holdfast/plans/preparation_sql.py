"""DuckDB reference SQL for the preparation queries."""

from holdfast.plans.inputs_sql import (
    DECIMAL_PATTERN,
    IMPUTED_CTES,
    IMPUTED_CATEGORICAL,
    LEVELS_CTE,
    CSV_LINES_CTES,
    MEMBERS_CTES,
    TRAIN_MEDIAN,
    UNION_ALL,
    render_per_column,
)
from holdfast.sources.schemas import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    REQUIRED_FIELDS,
    SUBSCRIBER_FIELDS,
)

_AS_INTEGER = "CASE WHEN regexp_full_match({c}, '-?[0-9]{{1,9}}') THEN {c}::INT END"
_AS_DECIMAL = (
    "CASE WHEN regexp_full_match({c}, " + DECIMAL_PATTERN + ") THEN {c}::DOUBLE END"
)
# Avoid `isnan`: DuckDB evaluates it against Parquet statistics, which exclude NaN.
_CHARGES_WITHOUT_NAN = (
    "if(monthly_charges::VARCHAR LIKE '%nan', NULL, monthly_charges) AS monthly_charges"
)
_ONE_HOT_FEATURE_NAMES = render_per_column("'{c}_' || {c}", CATEGORICAL_COLUMNS)

SCAN_SUBSCRIBER_CSV = f"""
WITH {CSV_LINES_CTES},
records AS (
    SELECT * REPLACE ({render_per_column(_AS_INTEGER + " AS {c}", ["senior_citizen", "tenure"])},
                      {render_per_column(_AS_DECIMAL + " AS {c}", ["monthly_charges", "total_charges"])})
    FROM lines WHERE status = 'ok')
SELECT line_id, lines.file_name, lines.status, {render_per_column("records.{c}", SUBSCRIBER_FIELDS)}
FROM lines LEFT JOIN records USING (line_id)"""

_STRING_COLUMNS = [
    "customer_id",
    *CATEGORICAL_COLUMNS,
    "total_charges",
    "churn",
    "study_group",
    "notes",
]
SPLIT_FILES_ROUNDTRIP = f"""
SELECT * REPLACE ({render_per_column("nullif({c}, '') AS {c}", _STRING_COLUMNS)},
                  {_CHARGES_WITHOUT_NAN})
FROM subscribers"""

SURVIVAL_TARGETS = f"""
WITH {MEMBERS_CTES},
billed AS (
    SELECT *, CASE WHEN regexp_full_match(
        total_charges, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(total_charges AS DOUBLE) END AS total
    FROM members)
SELECT customer_id, churned, coalesce(tenure, 0) AS duration, tenure IS NULL AS tenure_missing,
       if(isfinite(total), total, NULL) AS total_billed
FROM billed"""


def _build_validation_sql(
    check_name: str, violation_condition: str, columns: list[str]
) -> str:
    template = f"""
    SELECT '{{c}}' AS column_name, '{check_name}' AS check_name, count(*) AS violations,
           min(customer_id) AS first_customer_id
    FROM cleaned WHERE {violation_condition}"""
    return render_per_column(template, columns, UNION_ALL)


VALIDATE_CLEANED = f"""
WITH cleaned AS (
    SELECT * REPLACE ({_CHARGES_WITHOUT_NAN}),
           if(lower(churn) = 'yes', 1, 0) AS churned, coalesce(tenure, 0) AS duration
    FROM subscribers)
{_build_validation_sql("not_null", "{c} IS NULL", [*REQUIRED_FIELDS, "churned", "duration"])}
UNION ALL {_build_validation_sql("non_negative", "{c} < 0", ["tenure", "duration"])}
UNION ALL {_build_validation_sql("allowed", "{c} NOT IN (0, 1)", ["senior_citizen", "churned"])}
UNION ALL {_build_validation_sql("allowed", "{c} NOT IN ('Yes', 'No')", ["churn"])}"""

IMPUTE_GAPS = f"WITH {IMPUTED_CTES} SELECT * FROM filled"

_NUMERIC_ENTRY = "SELECT customer_id, {i} - 1, '{c}', {c} FROM filled WHERE {c} <> 0"
ONE_HOT_FEATURES = f"""
WITH {IMPUTED_CTES}, {LEVELS_CTE}
SELECT customer_id, feature_index::INT AS feature_index, feature, 1::DOUBLE AS feature_value
FROM (SELECT customer_id, unnest([{_ONE_HOT_FEATURE_NAMES}]) AS feature FROM filled)
JOIN (SELECT feature, 2 + row_number() OVER (ORDER BY field, level) AS feature_index FROM levels)
    USING (feature)
UNION ALL {render_per_column(_NUMERIC_ENTRY, NUMERIC_COLUMNS, UNION_ALL)}"""

_NUMERIC_FEATURE = (
    "SELECT '{c}', '{c}', count(*) FROM train WHERE isfinite({c}::DOUBLE)"
)
FEATURE_LEAKAGE_AUDIT = f"""
WITH {MEMBERS_CTES}, {LEVELS_CTE}
SELECT *, source_column <> 'tenure' AS in_survival,
       source_column NOT IN ('tenure', 'monthly_charges') AS in_clv, true AS in_uplift,
       in_clv AND regexp_matches(feature, 'monthly_charges|total_charges|tenure') AS leaks
FROM (SELECT feature, source_column, train_rows FROM levels
      UNION ALL {render_per_column(_NUMERIC_FEATURE, NUMERIC_COLUMNS, UNION_ALL)})"""

ENCODE_NEW_LINES = f"""
WITH {MEMBERS_CTES}, {LEVELS_CTE}, {CSV_LINES_CTES},
filled AS (
    SELECT line_id, customer_id,
           {render_per_column(f"coalesce({_AS_DECIMAL}, {TRAIN_MEDIAN}) AS {{c}}", NUMERIC_COLUMNS)},
           {render_per_column(IMPUTED_CATEGORICAL, CATEGORICAL_COLUMNS)}
    FROM lines WHERE status = 'ok'),
encoded AS (
    SELECT *, [f FOR f IN [{_ONE_HOT_FEATURE_NAMES}] IF list_contains(vocabulary, f)] AS known
    FROM filled, (SELECT list(feature) AS vocabulary FROM levels))
SELECT line_id, customer_id, monthly_charges, senior_citizen, tenure,
       coalesce(array_to_string(known, '|'), '') AS indicators,
       (15 - len(known))::INT AS unseen_levels
FROM encoded"""
