-- The staged rows in a table called chosen, cleaned.
WITH dates AS (${date_readings}), prices AS (${price_readings})
SELECT w.order_id, w.customer_id, ordered.day AS order_date, shipped.day AS ship_date,
    nullif(trim(w.product_id, ' '), '') AS product_id,
    nullif(trim(w.product_category, ' '), '') AS product_category,
    nullif(trim(w.product_name, ' '), '') AS product_name,
    q.units AS quantity, unit.amount AS unit_price, total.amount AS total_price,
    CASE WHEN upper(trim(w.discount_code, ' ')) NOT IN ('', 'NA', 'NONE', 'NULL')
        THEN upper(trim(w.discount_code, ' '))
    END AS discount_code,
    coalesce(p.standard, nullif(trim(w.payment_method, ' '), '')) AS payment_method,
    c.city, c.zip_code,
    coalesce(s.standard, nullif(trim(w.order_status, ' '), '')) AS order_status,
    w.loaded_at,
    CASE
        WHEN w.order_id IS NULL THEN 'missing order_id'
        WHEN w.customer_id IS NULL THEN 'missing customer_id'
    END AS data_quality_flags
FROM chosen w
LEFT JOIN dates ordered ON ordered.raw = w.order_date
LEFT JOIN dates shipped ON shipped.raw = w.ship_date
LEFT JOIN (${quantity_readings}) q ON q.raw = w.quantity
LEFT JOIN prices unit ON unit.raw = w.unit_price
LEFT JOIN prices total ON total.raw = w.total_price
LEFT JOIN (${payment_aliases}) p ON p.spelling = lower(trim(w.payment_method, ' '))
LEFT JOIN (${status_aliases}) s ON s.spelling = lower(trim(w.order_status, ' '))
LEFT JOIN (${city_readings}) c ON c.raw = w.city
