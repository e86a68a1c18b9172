WITH {star_model},
lags AS (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, txn_day,
           CAST(CAST(timezone('UTC', loaded_at) AS DATE) - txn_day AS BIGINT) AS lag_days
    FROM feed
)
SELECT load_day, count(*) AS rows,
       count(*) FILTER (WHERE lag_days > 2) AS late_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE txn_day IS NULL) AS unparseable_rows,
       count(*) FILTER (WHERE lag_days < 0) AS future_dated_rows
FROM lags GROUP BY load_day
