WITH d AS (
    SELECT transaction_id, count(*) AS deliveries, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM txn_feed GROUP BY transaction_id HAVING count(*) > 1
),
v AS (
    SELECT transaction_id, count(*) AS distinct_versions
    FROM (SELECT DISTINCT transaction_id, account_id, merchant_id, txn_date, amount, is_refund FROM txn_feed)
    GROUP BY transaction_id
)
SELECT d.transaction_id, d.deliveries, v.distinct_versions, d.first_loaded_at, d.last_loaded_at,
       v.distinct_versions > 1 AS corrected
FROM d JOIN v USING (transaction_id)
