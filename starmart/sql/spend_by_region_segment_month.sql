WITH {star_model}
SELECT year, month, region, segment, count(*) AS txn_count,
       CAST(sum(signed_amount) AS DECIMAL(28,2)) AS net_revenue,
       count(*) FILTER (WHERE is_refund) AS refund_count
FROM detail GROUP BY year, month, region, segment
