SELECT order_month, sum(amount)::DECIMAL(20, 2) AS revenue
FROM (${folded_orders})
GROUP BY order_month
