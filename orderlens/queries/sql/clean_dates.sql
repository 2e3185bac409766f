WITH dates AS (${date_readings})
SELECT r.order_id, r.customer_id, r.order_date AS raw_order_date, r.ship_date AS raw_ship_date,
    ordered.day AS order_date, shipped.day AS ship_date
FROM raw_orders r
LEFT JOIN dates ordered ON ordered.raw = r.order_date
LEFT JOIN dates shipped ON shipped.raw = r.ship_date
