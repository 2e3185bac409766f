WITH RECURSIVE pairs AS (
    SELECT DISTINCT lower(nullif(trim(order_id, ' '), '')) AS o, lower(trim(customer_id, ' ')) AS c
    FROM raw_orders
    WHERE c <> ''
),
spokes AS (SELECT c AS a, min(c) OVER (PARTITION BY o) AS b FROM pairs WHERE o IS NOT NULL),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(customer_id, origin) AS (
    SELECT DISTINCT c, c FROM pairs WHERE c NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id AND b > origin
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
