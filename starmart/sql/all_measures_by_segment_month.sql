WITH {star_model},
months AS (SELECT DISTINCT year, month FROM dim_date),
m AS (
    SELECT year * 12 + month - 1 AS p, segment, CAST(sum(signed_amount) AS DECIMAL(28,2)) AS net_revenue,
           count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS gross_amount,
           count(*) FILTER (WHERE is_refund) AS refund_count, CAST(sum(hits) AS BIGINT) AS exception_count
    FROM detail WHERE in_calendar GROUP BY year, month, segment
),
segments AS (SELECT DISTINCT segment FROM m),
grid AS (
    SELECT segment, unnest((SELECT list(year * 12 + month - 1) FROM months)) AS p FROM segments
),
g AS (
    SELECT CAST(grid.p // 12 AS INTEGER) AS year, CAST(grid.p % 12 + 1 AS INTEGER) AS month, grid.segment,
           coalesce(cur.n, 0) AS n, cur.gross_amount, coalesce(cur.refund_count, 0) AS refund_count,
           coalesce(cur.exception_count, 0) AS exception_count,
           cur.net_revenue, ly.net_revenue AS net_revenue_ly, prev.net_revenue AS net_revenue_prev
    FROM grid
    LEFT JOIN m cur ON cur.p = grid.p AND cur.segment IS NOT DISTINCT FROM grid.segment
    LEFT JOIN m ly ON ly.p = grid.p - 12 AND ly.segment IS NOT DISTINCT FROM grid.segment
    LEFT JOIN m prev ON prev.p = grid.p - 1 AND prev.segment IS NOT DISTINCT FROM grid.segment
)
SELECT year, month, segment, n AS total_transactions, net_revenue, gross_amount,
       CAST(gross_amount AS DOUBLE) / nullif(n, 0) AS average_ticket,
       refund_count, CAST(refund_count AS DOUBLE) / nullif(n, 0) AS refund_rate,
       exception_count, CAST(exception_count AS DOUBLE) / nullif(n, 0) AS exception_rate,
       1 - coalesce(CAST(exception_count AS DOUBLE) / nullif(n, 0), 0) AS data_quality_score,
       CAST(sum(net_revenue) OVER (PARTITION BY segment, year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS net_revenue_ytd,
       net_revenue_ly,
       (CAST(coalesce(net_revenue, 0) AS DOUBLE) - CAST(net_revenue_prev AS DOUBLE)) / nullif(CAST(net_revenue_prev AS DOUBLE), 0) AS net_revenue_mom_pct
FROM g
