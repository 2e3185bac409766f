WITH chosen AS (${latest_order_rows})
SELECT * FROM (${chosen_rows_cleaned})
