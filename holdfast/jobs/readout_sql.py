"""DuckDB reference SQL for the model-free metrics of the offer readout.

`matched_effect` compares treatment and control within strata of similar customers. The model-based
estimates should agree with it.
"""

RAW_AND_MATCHED_EFFECTS = """
WITH cases AS (
    SELECT *, CASE WHEN tenure >= 36 THEN '36+' WHEN tenure >= 12 THEN '12-35'
                   WHEN tenure >= 0 THEN '0-11' ELSE 'unknown' END AS band
    FROM (SELECT DISTINCT * FROM offer_outcomes)
    JOIN (SELECT DISTINCT * FROM subscribers) USING (customer_id)
    WHERE treated IN (0, 1) AND churned IN (0, 1)),
matched AS (
    SELECT *, avg(churned) FILTER (treated = 0) OVER cell
              - avg(churned) FILTER (treated = 1) OVER cell AS cell_effect
    FROM cases WINDOW cell AS (
        PARTITION BY contract, band, internet_service, paperless_billing, market_competition)),
arms AS (
    SELECT dimension, subgroup, count(*) AS customers, sum(treated)::BIGINT AS n1,
           customers - n1 AS n0, avg(churned) FILTER (treated = 0) AS p0,
           avg(churned) FILTER (treated = 1) AS p1, avg(cell_effect) AS matched_effect
    FROM (SELECT *, unnest(['overall', 'contract', 'tenure']) AS dimension,
                 unnest(['all', coalesce(contract, 'unknown'), band]) AS subgroup FROM matched)
    GROUP BY dimension, subgroup)
SELECT dimension, subgroup, customers, n1 AS treated_customers,
       if(least(n0, n1) >= 5, p0 - p1, NULL) AS raw_effect,
       sqrt(p0 * (1 - p0) / n0 + p1 * (1 - p1) / n1) AS raw_se, matched_effect
FROM arms"""
