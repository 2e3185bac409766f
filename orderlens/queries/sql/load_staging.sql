SELECT * FROM raw_orders
UNION ALL BY NAME
SELECT *, TIMESTAMP '2025-02-01 06:00:00' AS loaded_at FROM landing_orders
