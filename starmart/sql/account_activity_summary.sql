WITH {star_model}
SELECT f.account_id, count(*) AS txn_count,
       CAST(sum(CASE WHEN coalesce(f.is_refund, false) THEN -abs(f.amount) ELSE f.amount END) AS DECIMAL(28,2)) AS net_revenue,
       min(f.txn_day) AS first_txn_day, max(f.txn_day) AS last_txn_day,
       f.account_id IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) AS known
FROM feed f WHERE f.account_id IS NOT NULL
GROUP BY f.account_id
