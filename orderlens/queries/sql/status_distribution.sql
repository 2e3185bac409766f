SELECT min(order_status) AS order_status, count(DISTINCT order_key) AS orders,
    orders / nullif(sum(orders) OVER (), 0) AS order_share
FROM (${folded_orders})
GROUP BY status_key
