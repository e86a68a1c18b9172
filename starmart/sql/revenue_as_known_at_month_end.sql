WITH {star_model},
f AS (SELECT *, date_trunc('month', timezone('UTC', loaded_at)) AS delivered FROM feed),
months AS (SELECT DISTINCT delivered AS as_of FROM f),
latest AS (
    SELECT as_of, txn_day, amount, is_refund FROM months JOIN f ON f.delivered <= months.as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, transaction_id ORDER BY loaded_at DESC) = 1
)
SELECT CAST(year(as_of) AS INTEGER) AS as_of_year, CAST(month(as_of) AS INTEGER) AS as_of_month,
       CAST(year(txn_day) AS INTEGER) AS year, CAST(month(txn_day) AS INTEGER) AS month,
       count(*) AS txn_count,
       CAST(sum(CASE WHEN coalesce(is_refund, false) THEN -abs(amount) ELSE amount END) AS DECIMAL(28,2)) AS net_revenue
FROM latest GROUP BY ALL
