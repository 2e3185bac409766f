WITH facts AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_key) AS first_day FROM (${folded_orders})
)
SELECT order_month, count(DISTINCT order_key) AS orders, count(DISTINCT customer_key) AS customers,
    count(DISTINCT customer_key) FILTER (order_date = first_day) AS new_customers,
    sum(amount)::DOUBLE / nullif(orders, 0) AS aov
FROM facts
GROUP BY order_month
