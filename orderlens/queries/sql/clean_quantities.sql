SELECT r.order_id, r.customer_id, r.quantity AS raw_quantity, q.units AS quantity
FROM raw_orders r
LEFT JOIN (${quantity_readings}) q ON q.raw = r.quantity
