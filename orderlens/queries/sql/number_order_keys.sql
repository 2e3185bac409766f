WITH pairs AS (
    SELECT trim(order_id, ' ') AS o, trim(customer_id, ' ') AS c
    FROM raw_orders
    QUALIFY row_number() OVER (PARTITION BY lower(o), lower(c) ORDER BY o, c) = 1
)
SELECT row_number() OVER (ORDER BY lower(o) NULLS FIRST, lower(c) NULLS FIRST) AS id,
    o AS order_id, c AS customer_id
FROM pairs
