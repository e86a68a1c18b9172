SELECT transaction_id, account_id, merchant_id, txn_date, amount, is_refund, loaded_at FROM txn_feed
