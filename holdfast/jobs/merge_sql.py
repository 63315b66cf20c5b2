"""DuckDB reference SQL for the subscriber merge job's output."""

from holdfast.plans.inputs_sql import CSV_LINES_CTES, MEMBERS_CTES, render_per_column
from holdfast.sources.schemas import SUBSCRIBER_FIELDS

MERGED_SUBSCRIBERS = f"""
WITH {CSV_LINES_CTES}, {MEMBERS_CTES},
newest AS (
    FROM valid_lines QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY exported_at DESC, line_id DESC) = 1)
SELECT {render_per_column("newest.{c}", SUBSCRIBER_FIELDS)}, study_group,
       if(study_group IS NULL, 'inserted', 'updated') AS origin, line_id
FROM newest LEFT JOIN members USING (customer_id)
UNION ALL
SELECT {", ".join(SUBSCRIBER_FIELDS)}, study_group, 'kept', NULL
FROM members ANTI JOIN newest USING (customer_id)"""
