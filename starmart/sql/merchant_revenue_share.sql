WITH s AS (
    SELECT merchant_id, CASE WHEN coalesce(is_refund, false) THEN -abs(amount) ELSE amount END AS signed FROM txn_feed
),
per AS (SELECT merchant_id, count(*) AS txn_count, CAST(sum(signed) AS DECIMAL(28,2)) AS net_revenue FROM s GROUP BY merchant_id)
SELECT merchant_id, txn_count, net_revenue,
       CAST(net_revenue AS DOUBLE) / nullif(CAST((SELECT sum(signed) FROM s) AS DOUBLE), 0) AS share_of_net,
       coalesce(merchant_id IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL), false) AS known
FROM per
