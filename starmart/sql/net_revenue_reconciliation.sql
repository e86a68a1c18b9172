WITH {star_model},
pops AS (
    SELECT 'all_rows' AS population, count(*) AS fact_rows, CAST(sum(signed_amount) AS DECIMAL(28,2)) AS net_revenue FROM checked
    UNION ALL
    SELECT 'calendar_rows', count(*), CAST(sum(signed_amount) AS DECIMAL(28,2)) FROM checked WHERE in_calendar
    UNION ALL
    SELECT 'resolved_rows', count(*), CAST(sum(signed_amount) AS DECIMAL(28,2)) FROM checked
    WHERE in_calendar AND account_key IS NOT NULL AND merchant_key IS NOT NULL
)
SELECT population, fact_rows, net_revenue, (SELECT count(*) FROM checked) - fact_rows AS excluded_rows FROM pops
