WITH v AS (
    SELECT transaction_id, loaded_at, account_id, merchant_id, txn_date, amount, is_refund,
           CASE WHEN coalesce(is_refund, false) THEN -abs(amount) ELSE amount END AS signed,
           row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) AS first_rank,
           row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS last_rank
    FROM txn_feed
),
f AS (SELECT * FROM v WHERE first_rank = 1),
l AS (SELECT * FROM v WHERE last_rank = 1),
per_id AS (
    SELECT l.transaction_id,
           CASE WHEN length(l.txn_date) = 10 AND regexp_full_match(l.txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(l.txn_date, '%Y-%m-%d') AS DATE) END AS day,
           (f.account_id IS DISTINCT FROM l.account_id OR f.merchant_id IS DISTINCT FROM l.merchant_id
            OR f.txn_date IS DISTINCT FROM l.txn_date OR f.amount IS DISTINCT FROM l.amount
            OR f.is_refund IS DISTINCT FROM l.is_refund) AS corrected,
           f.signed AS first_signed, l.signed AS latest_signed
    FROM l JOIN f ON f.transaction_id = l.transaction_id
),
g AS (
    SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
           count(*) AS transactions,
           count(*) FILTER (WHERE corrected) AS corrected_transactions,
           CAST(sum(first_signed) AS DECIMAL(28,2)) AS first_delivered_net,
           CAST(sum(latest_signed) AS DECIMAL(28,2)) AS latest_delivered_net
    FROM per_id GROUP BY 1, 2
)
SELECT year, month, transactions, corrected_transactions, first_delivered_net, latest_delivered_net,
       CAST(coalesce(latest_delivered_net, 0) - coalesce(first_delivered_net, 0) AS DECIMAL(28,2)) AS net_change
FROM g
