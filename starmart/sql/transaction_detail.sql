WITH {star_model}
SELECT transaction_id, date, year, month, region, segment, merchant_name, category, amount, signed_amount, is_refund
FROM detail
