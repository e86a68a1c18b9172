WITH {star_model}
SELECT 'fact_transaction' AS name, count(*) AS row_count FROM fact
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_account', count(*) FROM dim_account
UNION ALL SELECT 'dim_merchant', count(*) FROM dim_merchant
UNION ALL SELECT 'dq_exceptions', count(*) FROM exceptions
UNION ALL SELECT 'vw_daily_spend', count(*) FROM (
    SELECT DISTINCT date, region, category FROM detail
    WHERE in_calendar AND account_key IS NOT NULL AND merchant_key IS NOT NULL)
UNION ALL SELECT 'vw_monthly_kpi', count(*) FROM (SELECT DISTINCT year, month FROM detail WHERE in_calendar)
UNION ALL SELECT 'vw_dq_exceptions', count(*) FROM (SELECT DISTINCT rule, severity FROM exceptions)
