WITH {star_model},
ids AS (
    SELECT lower(trim(account_id, ' ')) AS plain, min(account_id) AS only_id
    FROM accounts WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT account_id) = 1
),
dated AS (
    SELECT *, trim(txn_date, ' ') AS t,
           CASE WHEN txn_day IS NOT NULL THEN NULL
                WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(t, '%Y-%m-%d')
                WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(t, '%Y/%m/%d')
                WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(t, '%d/%m/%Y') END AS found
    FROM feed
)
SELECT transaction_id, coalesce(only_id, account_id) AS account_id, merchant_id,
       coalesce(strftime(found, '%Y-%m-%d'), txn_date) AS txn_date, amount, is_refund, loaded_at,
       coalesce(only_id <> account_id, false) AS account_repaired, found IS NOT NULL AS date_repaired
FROM dated LEFT JOIN ids ON lower(trim(dated.account_id, ' ')) = ids.plain
