SELECT * REPLACE (
    if(created_at >= TIMESTAMP '2023-12-01', NULL, unit_price) AS unit_price,
    if(created_at >= TIMESTAMP '2023-12-01', NULL, total_price) AS total_price
)
FROM published_orders
