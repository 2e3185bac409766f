WITH per_load AS (
    SELECT lower(trim(order_id, ' ')) AS o, lower(trim(customer_id, ' ')) AS c, loaded_at,
        min(coalesce(standard, trim(order_status, ' '))) AS status
    FROM raw_orders
    LEFT JOIN (${status_aliases}) ON spelling = lower(trim(order_status, ' '))
    WHERE o <> '' AND c <> '' AND trim(order_status, ' ') <> ''
    GROUP BY ALL
),
starts AS (
    SELECT * FROM per_load
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY o, c ORDER BY loaded_at)
)
SELECT o AS order_id, c AS customer_id, (row_number() OVER w)::INTEGER AS spell_no,
    status AS order_status, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY o, c ORDER BY loaded_at)
