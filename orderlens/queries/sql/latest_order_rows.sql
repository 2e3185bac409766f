WITH keyed AS (
    SELECT *, coalesce(trim(order_id, ' ') <> '' AND trim(customer_id, ' ') <> '', FALSE) AS has_key
    FROM raw_orders
),
winners AS (
    SELECT * EXCLUDE (has_key) FROM keyed WHERE has_key
    QUALIFY row_number() OVER (
        PARTITION BY lower(trim(order_id, ' ')), lower(trim(customer_id, ' '))
        ORDER BY loaded_at DESC, order_id, customer_id, order_date, ship_date, product_id,
            product_category, product_name, quantity, unit_price, total_price, discount_code,
            payment_method, city, zip_code, order_status
    ) = 1
    UNION ALL
    SELECT * EXCLUDE (has_key, loaded_at), max(loaded_at) FROM keyed WHERE NOT has_key GROUP BY ALL
)
SELECT * REPLACE (
    nullif(trim(order_id, ' '), '') AS order_id,
    nullif(trim(customer_id, ' '), '') AS customer_id
)
FROM winners
