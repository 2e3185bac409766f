SELECT order_id, customer_id, order_status AS raw_order_status,
    coalesce(standard, nullif(trim(order_status, ' '), '')) AS order_status
FROM raw_orders
LEFT JOIN (${status_aliases}) ON spelling = lower(trim(order_status, ' '))
