WITH {star_model}
SELECT year, month, count(*) AS fact_rows,
       CAST(sum(signed_amount) AS DECIMAL(28,2)) AS net_revenue,
       count(*) FILTER (WHERE hits > 0) AS flagged_rows,
       CAST(sum(signed_amount) FILTER (WHERE hits > 0) AS DECIMAL(28,2)) AS flagged_net_revenue,
       CAST(count(*) FILTER (WHERE hits > 0) AS DOUBLE) / count(*) AS flagged_share
FROM detail GROUP BY year, month
