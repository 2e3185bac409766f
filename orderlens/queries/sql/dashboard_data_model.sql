WITH facts AS (${folded_orders})
SELECT 'fact_orders' AS table_name, count(*) AS total_rows FROM facts
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_key) FROM facts
UNION ALL SELECT 'dim_product', count(DISTINCT product_key) FROM facts
UNION ALL
SELECT 'dim_city', count(city_key)
FROM (SELECT city_key FROM facts UNION SELECT city_key FROM (${listed_cities}))
UNION ALL
SELECT 'dim_date', coalesce(make_date(max(year(day)), 12, 31) - make_date(min(year(day)), 1, 1) + 1, 0)
FROM (SELECT unnest([order_date, ship_date]) AS day FROM facts)
