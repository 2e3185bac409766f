WITH winners AS (
    SELECT o, c, d.day
    FROM (${keyed_staging}) r
    JOIN (${date_readings}) d ON d.raw = r.order_date
    QUALIFY row_number() OVER (PARTITION BY o, c ORDER BY r.loaded_at DESC, d.day) = 1
)
SELECT id, coalesce(p.order_date, w.day) AS order_date,
    p.order_date IS NULL AND w.day IS NOT NULL AS backfilled
FROM published_orders p
LEFT JOIN winners w ON o = lower(trim(p.order_id, ' ')) AND c = lower(trim(p.customer_id, ' '))
