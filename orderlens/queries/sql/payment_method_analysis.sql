SELECT min(payment_method) AS payment_method, count(DISTINCT order_key) AS orders,
    sum(amount)::DECIMAL(20, 2) AS revenue, orders / nullif(sum(orders) OVER (), 0) AS order_share
FROM (${folded_orders})
GROUP BY payment_key
