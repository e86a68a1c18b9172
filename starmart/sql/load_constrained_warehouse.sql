WITH {star_model},
loaded_account AS (
    SELECT account_id, CAST(row_number() OVER (ORDER BY account_id) AS INTEGER) AS account_key
    FROM (SELECT DISTINCT account_id FROM accounts
          WHERE length(account_id) <= 20 AND coalesce(length(region), 0) <= 40 AND coalesce(length(segment), 0) <= 20)
),
loaded_merchant AS (
    SELECT merchant_id, CAST(row_number() OVER (ORDER BY merchant_id) AS INTEGER) AS merchant_key
    FROM (SELECT DISTINCT merchant_id FROM merchants
          WHERE merchant_id IS NOT NULL AND coalesce(length(merchant_name), 0) <= 80 AND coalesce(length(category), 0) <= 40)
),
latest AS (
    SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
)
SELECT transaction_id, CAST(strftime(txn_day, '%Y%m%d') AS INTEGER) AS date_key, account_key, merchant_key, amount,
       CAST(CASE WHEN coalesce(is_refund, false) AND amount > 0 THEN -amount ELSE amount END AS DECIMAL(18, 2)) AS signed_amount,
       coalesce(is_refund, false) AS is_refund
FROM latest
LEFT JOIN loaded_account USING (account_id)
LEFT JOIN loaded_merchant USING (merchant_id)
WHERE length(transaction_id) <= 20 AND amount IS NOT NULL
  AND (txn_day IS NULL OR txn_day IN (SELECT date FROM dim_date))
