WITH keyed AS (
    SELECT * REPLACE (lower(trim(order_id, ' ')) AS order_id, lower(trim(customer_id, ' ')) AS customer_id)
    FROM raw_orders
    WHERE trim(order_id, ' ') <> '' AND trim(customer_id, ' ') <> ''
),
repeated AS (
    SELECT order_id, customer_id, count(*) AS row_count, count(DISTINCT loaded_at) AS load_count
    FROM keyed GROUP BY ALL HAVING count(*) > 1
),
versions AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM keyed),
version_counts AS (SELECT order_id, customer_id, count(*) AS version_count FROM versions GROUP BY ALL),
disagreements AS (
    SELECT order_id, customer_id, column_name
    FROM versions
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (order_id, customer_id))))
    GROUP BY ALL HAVING count(DISTINCT [cell]) > 1
),
conflicts AS (
    SELECT order_id, customer_id, string_agg(column_name, ',' ORDER BY ordinal_position) AS names
    FROM disagreements JOIN (${staged_columns}) USING (column_name)
    GROUP BY ALL
)
SELECT order_id, customer_id, row_count, load_count, version_count,
    coalesce(names, '') AS conflicting_columns
FROM repeated
JOIN version_counts USING (order_id, customer_id)
LEFT JOIN conflicts USING (order_id, customer_id)
