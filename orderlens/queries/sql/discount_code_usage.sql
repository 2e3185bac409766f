SELECT min(discount_code) AS discount_code, count(DISTINCT order_key) AS orders,
    count(DISTINCT customer_key) AS customers, sum(amount)::DECIMAL(20, 2) AS revenue,
    revenue::DOUBLE / nullif(orders, 0) AS aov
FROM (${folded_orders}) f
GROUP BY lower(rtrim(f.discount_code, ' '))
