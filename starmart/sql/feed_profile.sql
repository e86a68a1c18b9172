SELECT 'transaction_id' AS column_name, count(*) AS row_count, count(*) - count(transaction_id) AS null_count, count(DISTINCT transaction_id) AS distinct_count FROM txn_feed
UNION ALL SELECT 'account_id', count(*), count(*) - count(account_id), count(DISTINCT account_id) FROM txn_feed
UNION ALL SELECT 'merchant_id', count(*), count(*) - count(merchant_id), count(DISTINCT merchant_id) FROM txn_feed
UNION ALL SELECT 'txn_date', count(*), count(*) - count(txn_date), count(DISTINCT txn_date) FROM txn_feed
UNION ALL SELECT 'amount', count(*), count(*) - count(amount), count(DISTINCT amount) FROM txn_feed
UNION ALL SELECT 'is_refund', count(*), count(*) - count(is_refund), count(DISTINCT is_refund) FROM txn_feed
UNION ALL SELECT 'loaded_at', count(*), count(*) - count(loaded_at), count(DISTINCT loaded_at) FROM txn_feed
