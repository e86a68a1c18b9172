WITH {star_model}
SELECT date, year, month, region, category, count(*) AS txn_count,
       CAST(sum(signed_amount) AS DECIMAL(28,2)) AS net_amount,
       CAST(sum(CASE WHEN is_refund THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS refund_amount
FROM detail
WHERE in_calendar AND account_key IS NOT NULL AND merchant_key IS NOT NULL
GROUP BY date, year, month, region, category
