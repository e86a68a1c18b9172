WITH {star_model},
b AS (
    SELECT year, month, category, count(*) AS total_transactions,
           CAST(sum(signed_amount) AS DECIMAL(28,2)) AS net_revenue,
           CAST(sum(amount) AS DECIMAL(28,2)) AS gross_amount,
           count(*) FILTER (WHERE is_refund) AS refund_count
    FROM detail GROUP BY year, month, category
)
SELECT year, month, category, total_transactions, net_revenue, gross_amount,
       CAST(gross_amount AS DOUBLE) / nullif(total_transactions, 0) AS average_ticket,
       refund_count,
       CAST(refund_count AS DOUBLE) / nullif(total_transactions, 0) AS refund_rate
FROM b
