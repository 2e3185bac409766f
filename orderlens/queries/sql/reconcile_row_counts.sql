SELECT 'landing_orders' AS table_name, count(*) AS total_rows FROM landing_orders
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'published_orders', count(*) FROM published_orders
