WITH domains AS (
    SELECT column_name, lower(rtrim(cell, ' ')) AS folded, min(cell) AS raw_value
    FROM (${staged_cells})
    WHERE column_name IN (
        'order_date', 'ship_date', 'quantity', 'discount_code', 'payment_method', 'city',
        'zip_code', 'order_status'
    )
    GROUP BY ALL
)
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY folded NULLS FIRST) AS sort_position,
    raw_value
FROM domains
