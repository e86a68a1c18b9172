WITH {star_model}
SELECT CAST(year(opened_on) AS INTEGER) AS cohort_year, year AS txn_year, count(*) AS txn_count,
       CAST(sum(signed_amount) AS DECIMAL(28,2)) AS net_revenue,
       count(DISTINCT account_key) AS active_accounts
FROM detail WHERE in_calendar
GROUP BY 1, 2
