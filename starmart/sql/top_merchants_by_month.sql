WITH {star_model},
per AS (
    SELECT CAST(year(txn_day) AS INTEGER) AS year, CAST(month(txn_day) AS INTEGER) AS month, merchant_id,
           CAST(sum(CASE WHEN coalesce(is_refund, false) THEN -abs(amount) ELSE amount END) AS DECIMAL(28,2)) AS net_revenue,
           count(*) AS txn_count
    FROM feed
    WHERE merchant_id IN (SELECT merchant_id FROM merchants)
      AND year(txn_day) BETWEEN (SELECT lo FROM bounds) AND (SELECT hi FROM bounds)
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY net_revenue DESC NULLS LAST, merchant_id) AS INTEGER) AS rank
    FROM per
)
SELECT year, month, rank, merchant_id, net_revenue, txn_count FROM ranked WHERE rank <= 5
