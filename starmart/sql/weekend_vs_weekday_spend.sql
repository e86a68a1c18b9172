WITH {star_model},
a AS (
    SELECT year, is_weekend, count(*) AS txn_count,
           CAST(sum(signed_amount) AS DECIMAL(28,2)) AS net_revenue,
           CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_ticket
    FROM detail WHERE in_calendar GROUP BY year, is_weekend
),
days AS (SELECT year, is_weekend, count(*) AS n FROM dim_date GROUP BY year, is_weekend)
SELECT a.year, a.is_weekend, a.txn_count, a.net_revenue, a.avg_ticket,
       CAST(a.txn_count AS DOUBLE) / days.n AS avg_daily_txns
FROM a JOIN days ON a.year = days.year AND a.is_weekend = days.is_weekend
