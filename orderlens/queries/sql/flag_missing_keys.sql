WITH trimmed AS (
    SELECT nullif(trim(order_id, ' '), '') AS order_id,
        nullif(trim(customer_id, ' '), '') AS customer_id, loaded_at
    FROM raw_orders
)
SELECT *,
    CASE
        WHEN order_id IS NULL THEN 'missing order_id'
        WHEN customer_id IS NULL THEN 'missing customer_id'
    END AS data_quality_flags
FROM trimmed
