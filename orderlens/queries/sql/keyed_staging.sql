-- The staged rows that have both ids, with those in the form in which they are matched.
SELECT *, lower(trim(order_id, ' ')) AS o, lower(trim(customer_id, ' ')) AS c
FROM raw_orders
WHERE o <> '' AND c <> ''
