feed AS (
    SELECT *,
           CASE WHEN length(txn_date) = 10 AND regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(txn_date, '%Y-%m-%d') AS DATE) END AS txn_day
    FROM txn_feed
),
years AS (
    SELECT CAST(year(txn_day) AS INTEGER) AS y, count(*) AS n FROM feed WHERE txn_day IS NOT NULL GROUP BY 1
),
bounds AS (
    SELECT min(y) AS lo, max(y) AS hi FROM years
    WHERE CAST(n AS DOUBLE) / (SELECT sum(n) FROM years) >= 0.01
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
           CAST(d AS DATE) AS date,
           CAST(year(d) AS INTEGER) AS year,
           CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(month(d) AS INTEGER) AS month,
           strftime(d, '%b') AS month_name,
           CAST(day(d) AS INTEGER) AS day,
           strftime(d, '%A') AS day_of_week,
           isodow(d) >= 6 AS is_weekend
    FROM bounds, generate_series(CAST(make_date(lo, 1, 1) AS TIMESTAMP), CAST(make_date(hi, 12, 31) AS TIMESTAMP), INTERVAL 1 DAY) g(d)
    WHERE lo IS NOT NULL
),
dim_account AS (
    SELECT CAST(row_number() OVER (ORDER BY account_id) AS INTEGER) AS account_key,
           account_id, region, segment,
           CASE WHEN length(opened_on) = 10 AND regexp_full_match(opened_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(opened_on, '%Y-%m-%d') AS DATE) END AS opened_on
    FROM accounts
),
dim_merchant AS (
    SELECT CAST(row_number() OVER (ORDER BY merchant_id) AS INTEGER) AS merchant_key,
           merchant_id, merchant_name, category
    FROM merchants
),
fact AS (
    SELECT f.transaction_id,
           CAST(year(f.txn_day) * 10000 + month(f.txn_day) * 100 + day(f.txn_day) AS INTEGER) AS date_key,
           a.account_key, m.merchant_key, f.amount,
           CAST(CASE WHEN coalesce(f.is_refund, false) THEN -abs(f.amount) ELSE f.amount END AS DECIMAL(18,2)) AS signed_amount,
           coalesce(f.is_refund, false) AS is_refund
    FROM feed f
    LEFT JOIN dim_account a ON f.account_id = a.account_id
    LEFT JOIN dim_merchant m ON f.merchant_id = m.merchant_id
),
checked AS (
    SELECT fact.*, c.date_key IS NOT NULL AS in_calendar,
           CAST(fact.merchant_key IS NULL AS INTEGER)
           + CAST(fact.account_key IS NULL AS INTEGER)
           + CAST(c.date_key IS NULL AS INTEGER)
           + CAST(coalesce(fact.signed_amount < 0 AND NOT fact.is_refund, false) AS INTEGER) AS hits
    FROM fact LEFT JOIN (SELECT date_key FROM dim_date) c ON fact.date_key = c.date_key
),
exceptions AS (
    SELECT transaction_id, 'orphan_merchant' AS rule, 'error' AS severity FROM checked WHERE merchant_key IS NULL
    UNION ALL
    SELECT transaction_id, 'orphan_account', 'error' FROM checked WHERE account_key IS NULL
    UNION ALL
    SELECT transaction_id, 'missing_or_out_of_range_date', 'error' FROM checked WHERE NOT in_calendar
    UNION ALL
    SELECT transaction_id, 'negative_non_refund', 'warning' FROM checked
    WHERE coalesce(signed_amount < 0 AND NOT is_refund, false)
),
detail AS (
    SELECT c.transaction_id, d.date, d.year, d.quarter, d.month, d.month_name, d.is_weekend,
           a.region, a.segment, a.opened_on, m.merchant_name, m.category,
           c.amount, c.signed_amount, c.is_refund, c.hits, c.in_calendar, c.account_key, c.merchant_key, c.date_key
    FROM checked c
    LEFT JOIN dim_date d ON c.date_key = d.date_key
    LEFT JOIN dim_account a ON c.account_key = a.account_key
    LEFT JOIN dim_merchant m ON c.merchant_key = m.merchant_key
)
