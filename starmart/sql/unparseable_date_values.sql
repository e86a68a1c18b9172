WITH {star_model}
SELECT txn_date, count(*) AS row_count FROM feed WHERE txn_day IS NULL GROUP BY txn_date
