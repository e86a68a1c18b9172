WITH {star_model},
t AS (SELECT (SELECT count(*) FROM fact) AS f, (SELECT count(*) FROM exceptions) AS e)
SELECT f AS total_fact_rows, e AS total_exceptions,
       CASE WHEN f = 0 THEN 0.0 ELSE round(CAST(e AS DOUBLE) / f, 4) END AS exception_rate,
       e = 0 AS passed, true AS gate_ok
FROM t
