WITH {star_model},
b AS (
    SELECT rule, severity, count(*) AS exception_count, (SELECT count(*) FROM fact) AS total_transactions
    FROM exceptions GROUP BY rule, severity
)
SELECT rule, severity, exception_count, total_transactions,
       CAST(exception_count AS DOUBLE) / nullif(total_transactions, 0) AS exception_rate,
       1.0 - CAST(exception_count AS DOUBLE) / nullif(total_transactions, 0) AS data_quality_score
FROM b
