WITH {star_model},
f AS (SELECT *, date_trunc('month', timezone('UTC', loaded_at)) AS delivered FROM feed),
runs AS (SELECT DISTINCT delivered AS run FROM f),
seen AS (SELECT run, f.* FROM runs JOIN f ON f.delivered <= runs.run),
shares AS (
    SELECT run, year(txn_day) AS y, count(*) / sum(count(*)) OVER (PARTITION BY run) AS share
    FROM seen WHERE txn_day IS NOT NULL GROUP BY run, y
),
spans AS (SELECT run, min(y) AS lo, max(y) AS hi FROM shares WHERE share >= 0.01 GROUP BY run),
facts AS (
    SELECT seen.run, a.account_key, m.merchant_key,
           coalesce(year(txn_day) BETWEEN lo AND hi, false) AS in_range,
           coalesce(amount < 0, false) AND NOT coalesce(is_refund, false) AS negative
    FROM seen
    LEFT JOIN spans ON spans.run = seen.run
    LEFT JOIN dim_account a ON a.account_id = seen.account_id
    LEFT JOIN dim_merchant m ON m.merchant_id = seen.merchant_id
),
t AS (
    SELECT run, count(*) AS n,
           count(*) FILTER (WHERE merchant_key IS NULL) AS om, count(*) FILTER (WHERE account_key IS NULL) AS oa,
           count(*) FILTER (WHERE NOT in_range) AS od, count(*) FILTER (WHERE negative) AS neg
    FROM facts GROUP BY run
),
r AS (
    SELECT run, n, 'orphan_merchant' AS rule, 'error' AS severity, om AS exception_count FROM t
    UNION ALL SELECT run, n, 'orphan_account', 'error', oa FROM t
    UNION ALL SELECT run, n, 'missing_or_out_of_range_date', 'error', od FROM t
    UNION ALL SELECT run, n, 'negative_non_refund', 'warning', neg FROM t
)
SELECT timezone('UTC', run + INTERVAL 1 MONTH) AS detected_at, rule, severity, exception_count,
       n AS total_fact_rows, CAST(exception_count AS DOUBLE) / n AS exception_rate
FROM r
