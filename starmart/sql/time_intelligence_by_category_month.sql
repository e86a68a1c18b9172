WITH {star_model},
months AS (SELECT DISTINCT year, month FROM dim_date),
m AS (
    SELECT year * 12 + month - 1 AS p, category, CAST(sum(signed_amount) AS DECIMAL(28,2)) AS net_revenue
    FROM detail WHERE in_calendar GROUP BY year, month, category
),
categories AS (SELECT DISTINCT category FROM m),
grid AS (
    SELECT category, unnest((SELECT list(year * 12 + month - 1) FROM months)) AS p FROM categories
),
g AS (
    SELECT CAST(grid.p // 12 AS INTEGER) AS year, CAST(grid.p % 12 + 1 AS INTEGER) AS month, grid.category,
           cur.net_revenue, ly.net_revenue AS net_revenue_ly, prev.net_revenue AS net_revenue_prev
    FROM grid
    LEFT JOIN m cur ON cur.p = grid.p AND cur.category IS NOT DISTINCT FROM grid.category
    LEFT JOIN m ly ON ly.p = grid.p - 12 AND ly.category IS NOT DISTINCT FROM grid.category
    LEFT JOIN m prev ON prev.p = grid.p - 1 AND prev.category IS NOT DISTINCT FROM grid.category
)
SELECT year, month, category, net_revenue,
       CAST(sum(net_revenue) OVER (PARTITION BY category, year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS net_revenue_ytd,
       net_revenue_ly,
       (CAST(coalesce(net_revenue, 0) AS DOUBLE) - CAST(net_revenue_prev AS DOUBLE)) / nullif(CAST(net_revenue_prev AS DOUBLE), 0) AS net_revenue_mom_pct
FROM g
