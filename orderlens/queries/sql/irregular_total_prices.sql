WITH candidates AS (SELECT total_price, replace(total_price, '$', '') AS candidate FROM raw_orders)
SELECT total_price FROM (${plain_amounts}) WHERE total_price IS NOT NULL AND amount IS NULL
