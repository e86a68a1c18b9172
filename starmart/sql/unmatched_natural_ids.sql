SELECT 'account' AS kind, account_id AS id_value, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total
FROM txn_feed
WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
GROUP BY account_id
UNION ALL
SELECT 'merchant', CAST(merchant_id AS VARCHAR), count(*), CAST(sum(amount) AS DECIMAL(28,2))
FROM txn_feed
WHERE merchant_id IS NULL OR merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL)
GROUP BY merchant_id
