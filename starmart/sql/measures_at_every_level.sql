WITH {star_model},
b AS (
    SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
                     CASE WHEN grouping(segment) = 0 THEN 'segment' END, CASE WHEN grouping(category) = 0 THEN 'category' END) AS level,
           year, region, segment, category, count(*) AS total_transactions,
           CAST(sum(signed_amount) AS DECIMAL(28,2)) AS net_revenue,
           CAST(sum(amount) AS DECIMAL(28,2)) AS gross_amount,
           count(*) FILTER (WHERE is_refund) AS refund_count,
           CAST(coalesce(sum(hits), 0) AS BIGINT) AS exception_count
    FROM detail GROUP BY CUBE (year, region, segment, category)
)
SELECT level, year, region, segment, category, total_transactions, net_revenue, gross_amount,
       CAST(gross_amount AS DOUBLE) / nullif(total_transactions, 0) AS average_ticket,
       refund_count, CAST(refund_count AS DOUBLE) / nullif(total_transactions, 0) AS refund_rate,
       exception_count, CAST(exception_count AS DOUBLE) / nullif(total_transactions, 0) AS exception_rate,
       1.0 - coalesce(CAST(exception_count AS DOUBLE) / nullif(total_transactions, 0), 0.0) AS data_quality_score
FROM b
