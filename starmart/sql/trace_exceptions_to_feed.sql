WITH {star_model},
traced AS (
    SELECT f.*, a.account_key, m.merchant_key, d.date_key
    FROM feed f
    LEFT JOIN dim_account a ON f.account_id = a.account_id
    LEFT JOIN dim_merchant m ON f.merchant_id = m.merchant_id
    LEFT JOIN dim_date d ON f.txn_day = d.date
)
SELECT transaction_id, rule, severity, account_id, merchant_id, txn_date, amount, is_refund, loaded_at
FROM (
    SELECT *, 'orphan_merchant' AS rule, 'error' AS severity FROM traced WHERE merchant_key IS NULL
    UNION ALL SELECT *, 'orphan_account', 'error' FROM traced WHERE account_key IS NULL
    UNION ALL SELECT *, 'missing_or_out_of_range_date', 'error' FROM traced WHERE date_key IS NULL
    UNION ALL SELECT *, 'negative_non_refund', 'warning' FROM traced WHERE amount < 0 AND NOT coalesce(is_refund, false)
)
