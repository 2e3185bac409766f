SELECT coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue, count(DISTINCT order_key) AS orders,
    revenue::DOUBLE / nullif(orders, 0) AS aov, count(DISTINCT customer_key) AS customers
FROM (${folded_orders})
