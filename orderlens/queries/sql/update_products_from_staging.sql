WITH winners AS (
    SELECT * FROM (${keyed_staging})
    QUALIFY row_number() OVER (
        PARTITION BY o, c ORDER BY loaded_at DESC, product_id, product_category, product_name
    ) = 1
),
matches AS (
    SELECT p.id, w.*
    FROM published_orders p
    JOIN winners w ON o = lower(trim(p.order_id, ' ')) AND c = lower(trim(p.customer_id, ' '))
)
SELECT id, product_id, product_category, product_name, FALSE AS was_matched
FROM published_orders ANTI JOIN matches USING (id)
UNION ALL
SELECT id, nullif(trim(product_id, ' '), ''), nullif(trim(product_category, ' '), ''),
    nullif(trim(product_name, ' '), ''), TRUE
FROM matches
