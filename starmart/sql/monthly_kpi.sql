WITH {star_model}
SELECT year, month, month_name, count(*) AS txn_count,
       CAST(sum(signed_amount) AS DECIMAL(28,2)) AS net_revenue,
       CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_ticket,
       CAST(count(*) FILTER (WHERE is_refund) AS DOUBLE) / count(*) AS refund_rate
FROM detail WHERE in_calendar
GROUP BY year, month, month_name
