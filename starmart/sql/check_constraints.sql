WITH {star_model},
keyviol AS (
    SELECT 'dim_date' AS table_name, 'pk:date_key' AS constraint_name,
           (SELECT coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT date_key AS k, count(*) AS n FROM dim_date GROUP BY 1)) AS violations
    UNION ALL SELECT 'dim_account', 'pk:account_key',
           (SELECT coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT account_key AS k, count(*) AS n FROM dim_account GROUP BY 1))
    UNION ALL SELECT 'dim_account', 'unique:account_id',
           (SELECT coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT account_id AS k, count(*) AS n FROM dim_account GROUP BY 1))
    UNION ALL SELECT 'dim_merchant', 'pk:merchant_key',
           (SELECT coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT merchant_key AS k, count(*) AS n FROM dim_merchant GROUP BY 1))
    UNION ALL SELECT 'dim_merchant', 'unique:merchant_id',
           (SELECT coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT merchant_id AS k, count(*) AS n FROM dim_merchant GROUP BY 1))
    UNION ALL SELECT 'fact_transaction', 'pk:transaction_id',
           (SELECT coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT transaction_id AS k, count(*) AS n FROM fact GROUP BY 1))
),
others AS (
    SELECT 'dim_date' AS table_name, 'not_null:date_key' AS constraint_name, count(*) FILTER (WHERE date_key IS NULL) AS violations FROM dim_date
    UNION ALL SELECT 'dim_date', 'not_null:date', count(*) FILTER (WHERE date IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'not_null:year', count(*) FILTER (WHERE year IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'not_null:quarter', count(*) FILTER (WHERE quarter IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'not_null:month', count(*) FILTER (WHERE month IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'not_null:month_name', count(*) FILTER (WHERE month_name IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'not_null:day', count(*) FILTER (WHERE day IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'not_null:day_of_week', count(*) FILTER (WHERE day_of_week IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'not_null:is_weekend', count(*) FILTER (WHERE is_weekend IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'length:month_name', count(*) FILTER (WHERE length(month_name) > 3) FROM dim_date
    UNION ALL SELECT 'dim_date', 'length:day_of_week', count(*) FILTER (WHERE length(day_of_week) > 9) FROM dim_date
    UNION ALL SELECT 'dim_account', 'length:account_id', count(*) FILTER (WHERE length(account_id) > 20) FROM dim_account
    UNION ALL SELECT 'dim_account', 'length:region', count(*) FILTER (WHERE length(region) > 40) FROM dim_account
    UNION ALL SELECT 'dim_account', 'length:segment', count(*) FILTER (WHERE length(segment) > 20) FROM dim_account
    UNION ALL SELECT 'dim_merchant', 'length:merchant_name', count(*) FILTER (WHERE length(merchant_name) > 80) FROM dim_merchant
    UNION ALL SELECT 'dim_merchant', 'length:category', count(*) FILTER (WHERE length(category) > 40) FROM dim_merchant
    UNION ALL SELECT 'fact_transaction', 'not_null:amount', count(*) FILTER (WHERE amount IS NULL) FROM fact
    UNION ALL SELECT 'fact_transaction', 'not_null:signed_amount', count(*) FILTER (WHERE signed_amount IS NULL) FROM fact
    UNION ALL SELECT 'fact_transaction', 'not_null:is_refund', count(*) FILTER (WHERE is_refund IS NULL) FROM fact
    UNION ALL SELECT 'fact_transaction', 'length:transaction_id', count(*) FILTER (WHERE length(transaction_id) > 20) FROM fact
    UNION ALL SELECT 'fact_transaction', 'fk:date_key', count(*) FROM fact WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)
    UNION ALL SELECT 'fact_transaction', 'fk:account_key', count(*) FROM fact WHERE account_key IS NOT NULL AND account_key NOT IN (SELECT account_key FROM dim_account)
    UNION ALL SELECT 'fact_transaction', 'fk:merchant_key', count(*) FROM fact WHERE merchant_key IS NOT NULL AND merchant_key NOT IN (SELECT merchant_key FROM dim_merchant)
)
SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations FROM keyviol
UNION ALL
SELECT table_name, constraint_name, CAST(violations AS BIGINT) FROM others
