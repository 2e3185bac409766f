SELECT count(DISTINCT order_key) AS orders,
    count(DISTINCT order_key) FILTER (status_key = 'delivered') AS delivered_orders,
    delivered_orders / nullif(orders, 0) AS fulfilment_rate
FROM (${folded_orders})
