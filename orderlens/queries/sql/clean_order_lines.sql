WITH versions AS (
    SELECT *, CASE WHEN count(DISTINCT product) OVER (PARTITION BY o, c) > 1 THEN product END AS line
    FROM (SELECT *, nullif(lower(trim(product_id, ' ')), '') AS product FROM (${keyed_staging}))
),
line_winners AS (
    SELECT * EXCLUDE (o, c, product, line) FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY o, c, line
        ORDER BY loaded_at DESC, order_id, customer_id, order_date, ship_date, product_id,
            product_category, product_name, quantity, unit_price, total_price, discount_code,
            payment_method, city, zip_code, order_status
    ) = 1
),
chosen AS (
    SELECT * REPLACE (trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id)
    FROM line_winners
    UNION ALL
    SELECT * FROM (${latest_order_rows}) WHERE order_id IS NULL OR customer_id IS NULL
)
SELECT * EXCLUDE (data_quality_flags) FROM (${chosen_rows_cleaned})
