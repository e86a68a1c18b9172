WITH {star_model}
SELECT * FROM dim_date
