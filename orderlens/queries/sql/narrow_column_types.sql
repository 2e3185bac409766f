SELECT * EXCLUDE (loaded_at, data_quality_flags) REPLACE (
    order_date::DATE AS order_date,
    ship_date::DATE AS ship_date,
    unit_price::DECIMAL(10, 2) AS unit_price,
    total_price::DECIMAL(10, 2) AS total_price
)
FROM orders_backup
WHERE coalesce(abs(unit_price), 0) < 100000000 AND coalesce(abs(total_price), 0) < 100000000
