-- The figures by which customers are segmented.
SELECT customer_key AS customer_id, max(max(order_date)) OVER () - max(order_date) AS recency_days,
    count(DISTINCT order_key) AS orders, sum(amount) AS revenue
FROM (${folded_orders})
WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_key
