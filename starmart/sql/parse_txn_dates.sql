WITH {star_model}
SELECT transaction_id, loaded_at, txn_date, txn_day,
       CAST(year(txn_day) * 10000 + month(txn_day) * 100 + day(txn_day) AS INTEGER) AS date_key
FROM feed
