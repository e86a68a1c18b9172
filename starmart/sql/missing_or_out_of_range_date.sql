WITH {star_model}
SELECT transaction_id FROM exceptions WHERE rule = 'missing_or_out_of_range_date'
