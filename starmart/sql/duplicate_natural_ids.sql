WITH a AS (
    SELECT account_id, count(*) AS copies FROM accounts GROUP BY account_id HAVING count(*) > 1
),
av AS (
    SELECT account_id, count(*) AS versions FROM (SELECT DISTINCT account_id, region, segment, opened_on FROM accounts) GROUP BY account_id
),
m AS (
    SELECT merchant_id, count(*) AS copies FROM merchants GROUP BY merchant_id HAVING count(*) > 1
),
mv AS (
    SELECT merchant_id, count(*) AS versions FROM (SELECT DISTINCT merchant_id, merchant_name, category FROM merchants) GROUP BY merchant_id
)
SELECT 'accounts' AS table_name, a.account_id AS id_value, a.copies, av.versions, av.versions > 1 AS conflicting
FROM a JOIN av ON a.account_id IS NOT DISTINCT FROM av.account_id
UNION ALL
SELECT 'merchants', CAST(m.merchant_id AS VARCHAR), m.copies, mv.versions, mv.versions > 1
FROM m JOIN mv ON m.merchant_id IS NOT DISTINCT FROM mv.merchant_id
