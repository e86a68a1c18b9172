WITH {star_model}
SELECT d.year, d.month, e.rule, e.severity, count(*) AS exception_count
FROM (
    SELECT date_key, 'orphan_merchant' AS rule, 'error' AS severity FROM checked WHERE merchant_key IS NULL
    UNION ALL SELECT date_key, 'orphan_account', 'error' FROM checked WHERE account_key IS NULL
    UNION ALL SELECT date_key, 'missing_or_out_of_range_date', 'error' FROM checked WHERE NOT in_calendar
    UNION ALL SELECT date_key, 'negative_non_refund', 'warning' FROM checked
    WHERE coalesce(signed_amount < 0 AND NOT is_refund, false)
) e
LEFT JOIN dim_date d ON e.date_key = d.date_key
GROUP BY d.year, d.month, e.rule, e.severity
