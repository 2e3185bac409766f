SELECT order_id, customer_id,
    nullif(trim(product_id, ' '), '') AS product_id,
    nullif(trim(product_category, ' '), '') AS product_category,
    nullif(trim(product_name, ' '), '') AS product_name
FROM raw_orders
