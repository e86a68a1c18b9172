WITH {star_model}
SELECT lookup, transaction_id, date_key, amount, signed_amount, is_refund
FROM (
    SELECT 'account' AS lookup, * FROM fact WHERE account_key IN (SELECT account_key FROM dim_account WHERE account_id = 'AC0000000002')
    UNION ALL
    SELECT 'merchant', * FROM fact WHERE merchant_key IN (SELECT merchant_key FROM dim_merchant WHERE merchant_id = 2)
    UNION ALL
    SELECT 'date', * FROM fact WHERE date_key = 20230615
)
