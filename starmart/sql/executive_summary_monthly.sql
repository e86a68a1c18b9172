WITH {star_model},
months AS (SELECT DISTINCT year, month, month_name FROM dim_date),
k AS (
    SELECT year, month, count(*) AS txn_count,
           CAST(sum(signed_amount) AS DECIMAL(28,2)) AS net_revenue,
           CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_ticket,
           CAST(count(*) FILTER (WHERE is_refund) AS DOUBLE) / count(*) AS refund_rate
    FROM detail WHERE in_calendar GROUP BY year, month
),
g AS (
    SELECT months.year, months.month, months.month_name, coalesce(k.txn_count, 0) AS txn_count,
           k.net_revenue, k.avg_ticket, k.refund_rate, prev.net_revenue AS prev
    FROM months
    LEFT JOIN k ON k.year = months.year AND k.month = months.month
    LEFT JOIN k prev ON prev.year * 12 + prev.month = months.year * 12 + months.month - 1
)
SELECT year, month, month_name, txn_count, net_revenue, avg_ticket, refund_rate,
       CAST(sum(net_revenue) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS net_revenue_ytd,
       (CAST(coalesce(net_revenue, 0) AS DOUBLE) - CAST(prev AS DOUBLE)) / nullif(CAST(prev AS DOUBLE), 0) AS net_revenue_mom_pct
FROM g
