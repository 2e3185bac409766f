SELECT k.city, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT order_key) AS orders, count(DISTINCT customer_key) AS customers
FROM (${folded_orders}) f
FULL JOIN (${listed_cities}) k ON k.city_key = f.city_key
GROUP BY k.city
