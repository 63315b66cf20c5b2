"""DuckDB reference queries for the subscriber streams' final results, computed over all lines."""

from holdfast.plans.inputs_sql import CSV_LINES_CTES, build_risk_ctes

DELIVERY_REPORT = f"""
WITH {CSV_LINES_CTES}
SELECT l.file_name, count(*) AS line_count, count(*) FILTER (l.status = 'blank') AS blank_lines,
       count(*) FILTER (l.status = 'malformed') AS malformed_lines,
       count(*) FILTER (l.status = 'header' AND v.status IS NULL) AS header_lines,
       count(v.status) AS valid_lines,
       count(*) FILTER (l.status = 'ok' AND v.status IS NULL) AS invalid_lines,
       avg((v.churn = 'Yes')::INT) AS churn_rate
FROM lines l LEFT JOIN valid_lines v USING (line_id) GROUP BY l.file_name"""

LINE_RISKS = f"""
WITH {CSV_LINES_CTES}, {build_risk_ctes("valid_lines", "line_id")}
SELECT line_id, customer_id, exported_at, risk FROM risks"""
