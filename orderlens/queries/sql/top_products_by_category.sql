SELECT order_month, category_key AS product_category,
    (row_number() OVER (
        PARTITION BY order_month, category_key ORDER BY sum(amount) DESC, product_key
    ))::INTEGER AS place,
    product_key AS product_id, sum(amount)::DECIMAL(20, 2) AS revenue
FROM (${folded_orders})
WHERE order_date IS NOT NULL AND product_key IS NOT NULL
GROUP BY order_month, category_key, product_key
QUALIFY place <= 3
