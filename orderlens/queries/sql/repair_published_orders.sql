WITH prices AS (${price_readings}),
suppliers AS (
    SELECT o, c, unit_price, total_price FROM (${keyed_staging})
    QUALIFY row_number() OVER (
        PARTITION BY o, c
        ORDER BY loaded_at DESC, product_id, product_category, product_name, unit_price, total_price
    ) = 1
),
repaired AS (
    SELECT p.* REPLACE (
        d.order_date AS order_date, n.product_id AS product_id, n.product_name AS product_name,
        n.product_category AS product_category, z.zip_code AS zip_code,
        if(created_at >= TIMESTAMP '2023-12-01', unit.amount, p.unit_price) AS unit_price,
        if(created_at >= TIMESTAMP '2023-12-01', total.amount, p.total_price) AS total_price
    )
    FROM published_orders p
    JOIN (${backfill_order_dates}) d ON d.id = p.id
    JOIN (${update_products_from_staging}) n ON n.id = p.id
    JOIN (${fill_zip_codes}) z ON z.id = p.id
    LEFT JOIN suppliers s ON o = lower(trim(p.order_id, ' ')) AND c = lower(trim(p.customer_id, ' '))
    LEFT JOIN prices unit ON unit.raw = s.unit_price
    LEFT JOIN prices total ON total.raw = s.total_price
)
SELECT r.*, concat_ws(',',
    if(r.order_date IS DISTINCT FROM p.order_date, 'order_date', NULL),
    if(r.product_id IS DISTINCT FROM p.product_id, 'product_id', NULL),
    if(r.product_category IS DISTINCT FROM p.product_category, 'product_category', NULL),
    if(r.product_name IS DISTINCT FROM p.product_name, 'product_name', NULL),
    if(r.unit_price IS DISTINCT FROM p.unit_price, 'unit_price', NULL),
    if(r.total_price IS DISTINCT FROM p.total_price, 'total_price', NULL),
    if(r.zip_code IS DISTINCT FROM p.zip_code, 'zip_code', NULL)
) AS changed_columns
FROM repaired r
JOIN published_orders p ON p.id = r.id
