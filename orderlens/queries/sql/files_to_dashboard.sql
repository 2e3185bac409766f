WITH raw_orders AS (
    SELECT * EXCLUDE (bad_line), TIMESTAMP '2000-01-01' AS loaded_at
    FROM (${import_order_files})
    WHERE bad_line IS NULL
),
published_orders AS (${clean_orders_with_audit})
SELECT * FROM (${refresh_dashboard})
