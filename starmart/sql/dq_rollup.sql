WITH {star_model}
SELECT rule, severity, count(*) AS exception_count FROM exceptions GROUP BY rule, severity
