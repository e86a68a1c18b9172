WITH {star_model}
SELECT e.transaction_id, e.rule, e.severity, f.date_key, f.amount, f.signed_amount, f.is_refund
FROM exceptions e JOIN fact f ON e.transaction_id = f.transaction_id
