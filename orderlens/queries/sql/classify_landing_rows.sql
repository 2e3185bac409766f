WITH staged AS (SELECT * EXCLUDE (loaded_at) FROM raw_orders)
SELECT l.*,
    CASE
        WHEN to_json(l)::VARCHAR IN (SELECT to_json(s)::VARCHAR FROM staged s) THEN 'repeat'
        WHEN coalesce(trim(l.order_id, ' '), '') = '' OR coalesce(trim(l.customer_id, ' '), '') = ''
            THEN 'no key'
        WHEN EXISTS (
            SELECT 1 FROM staged s
            WHERE lower(trim(s.order_id, ' ')) = lower(trim(l.order_id, ' '))
                AND lower(trim(s.customer_id, ' ')) = lower(trim(l.customer_id, ' '))
        ) THEN 'changed'
        ELSE 'new'
    END AS verdict
FROM landing_orders l
