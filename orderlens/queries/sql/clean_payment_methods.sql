SELECT order_id, customer_id, payment_method AS raw_payment_method,
    coalesce(standard, nullif(trim(payment_method, ' '), '')) AS payment_method
FROM raw_orders
LEFT JOIN (${payment_aliases}) ON spelling = lower(trim(payment_method, ' '))
