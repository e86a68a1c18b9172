SELECT transaction_id, account_id, merchant_id, txn_date, amount, is_refund, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn FROM txn_feed
) WHERE rn = 1
