WITH cells AS (
    SELECT order_id, customer_id, loaded_at, column_name, bad_value
    FROM raw_orders
    UNPIVOT (bad_value FOR column_name IN (order_date, ship_date, quantity, unit_price, total_price))
),
readable AS (
    SELECT unnest(['order_date', 'ship_date']) AS column_name, raw FROM (${date_readings})
    UNION ALL SELECT 'quantity', raw FROM (${quantity_readings}) WHERE units IS NOT NULL
    UNION ALL SELECT unnest(['unit_price', 'total_price']), raw FROM (${price_readings})
)
SELECT c.*
FROM cells c
ANTI JOIN readable r ON r.column_name = c.column_name AND r.raw = c.bad_value
WHERE trim(c.bad_value, ' ') <> ''
