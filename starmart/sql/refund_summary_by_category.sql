WITH {star_model}
SELECT category, count(*) AS txn_count,
       count(*) FILTER (WHERE is_refund) AS refund_count,
       CAST(sum(amount) FILTER (WHERE is_refund) AS DECIMAL(28,2)) AS refund_amount,
       count(*) FILTER (WHERE is_refund AND amount < 0) AS negative_refund_count,
       CAST(count(*) FILTER (WHERE is_refund) AS DOUBLE) / count(*) AS refund_rate
FROM detail GROUP BY category
