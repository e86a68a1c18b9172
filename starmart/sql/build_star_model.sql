WITH {star_model}
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_account', count(*) FROM dim_account
UNION ALL SELECT 'dim_merchant', count(*) FROM dim_merchant
UNION ALL SELECT 'fact_transaction', count(*) FROM fact
UNION ALL SELECT 'stg_transactions', count(*) FROM txn_feed
