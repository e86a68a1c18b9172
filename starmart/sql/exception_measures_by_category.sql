WITH {star_model},
b AS (SELECT category, count(*) AS total_transactions, coalesce(sum(hits), 0) AS exception_count FROM detail GROUP BY category)
SELECT category, total_transactions, CAST(exception_count AS BIGINT) AS exception_count,
       CAST(exception_count AS DOUBLE) / nullif(total_transactions, 0) AS exception_rate,
       1.0 - coalesce(CAST(exception_count AS DOUBLE) / nullif(total_transactions, 0), 0.0) AS data_quality_score
FROM b
