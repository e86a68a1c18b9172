WITH {star_model},
placed AS (
    SELECT year(txn_day) AS y, month(txn_day) AS m,
           coalesce(CASE WHEN coalesce(is_refund, false) THEN -abs(amount) ELSE amount END, 0) AS revenue,
           row_number() OVER (PARTITION BY transaction_id, loaded_at) AS copy,
           loaded_at = max(loaded_at) OVER (PARTITION BY transaction_id) AS latest,
           greatest(1, (SELECT count(*) FROM accounts a WHERE a.account_id = feed.account_id))
           * greatest(1, (SELECT count(*) FROM merchants x WHERE x.merchant_id = feed.merchant_id)) AS made
    FROM feed
)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       CAST(coalesce(sum(revenue) FILTER (copy = 1 AND latest), 0) AS DECIMAL(28,2)) AS latest_revenue,
       CAST(coalesce(sum(revenue) FILTER (copy = 1 AND NOT latest), 0) AS DECIMAL(28,2)) AS superseded_revenue,
       CAST(coalesce(sum(revenue) FILTER (copy > 1), 0) AS DECIMAL(28,2)) AS resent_revenue,
       CAST(sum(revenue * (made - 1)) AS DECIMAL(28,2)) AS multiplied_revenue,
       CAST(sum(revenue * made) AS DECIMAL(28,2)) AS reported_revenue
FROM placed GROUP BY y, m
