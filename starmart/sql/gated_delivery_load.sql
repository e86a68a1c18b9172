WITH {star_model},
f AS (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day,
           CAST(m.merchant_key IS NULL AS INTEGER) + CAST(a.account_key IS NULL AS INTEGER)
           + CAST(d.date IS NULL AS INTEGER)
           + CAST(coalesce(amount < 0, false) AND NOT coalesce(is_refund, false) AS INTEGER) AS hits
    FROM feed
    LEFT JOIN dim_account a ON a.account_id = feed.account_id
    LEFT JOIN dim_merchant m ON m.merchant_id = feed.merchant_id
    LEFT JOIN dim_date d ON d.date = feed.txn_day
)
SELECT load_day, count(*) AS fact_rows, CAST(sum(hits) AS BIGINT) AS exception_count,
       CAST(sum(hits) AS DOUBLE) / count(*) AS exception_rate,
       CAST(sum(hits) AS DOUBLE) / count(*) <= 0.05 AS published
FROM f GROUP BY load_day
