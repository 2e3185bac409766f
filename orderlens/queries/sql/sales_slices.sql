SELECT grouping(order_month, category_key, status_key, payment_key)::INTEGER AS rolled_up,
    order_month, category_key AS product_category, status_key AS order_status,
    payment_key AS payment_method, sum(amount)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT order_key) AS orders, count(DISTINCT customer_key) AS customers
FROM (${folded_orders})
GROUP BY CUBE (order_month, category_key, status_key, payment_key)
HAVING count(*) > 0
