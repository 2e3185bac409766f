WITH facts AS (
    SELECT *, coalesce(order_key <> '' AND customer_key <> '', FALSE) AS has_key,
        count(*) OVER (PARTITION BY order_key, customer_key) AS copies
    FROM (${folded_orders})
),
failures AS (
    SELECT
        count(*) FILTER (NOT has_key) AS missing_key,
        count(*) FILTER (has_key AND copies > 1) AS repeated_key,
        count(*) - count(order_date) AS missing_order_date,
        count(*) - count(total_price) AS missing_total_price,
        count(*) FILTER (ship_date < order_date) AS ships_before_order,
        count(*) FILTER (quantity > 0 AND total_price < 0 OR quantity < 0 AND total_price > 0) AS sign_mismatch,
        count(status_key) - count(s.spelling) AS unknown_status,
        count(payment_key) - count(p.spelling) AS unknown_payment_method,
        count(f.city_key) - count(k.city_key) AS unknown_city
    FROM facts f
    LEFT JOIN (${status_aliases}) s ON s.spelling = status_key AND s.spelling = lower(s.standard)
    LEFT JOIN (${payment_aliases}) p ON p.spelling = payment_key AND p.spelling = lower(p.standard)
    LEFT JOIN (${listed_cities}) k ON k.city_key = f.city_key
)
SELECT check_name, failed_rows, failed_rows = 0 AS passed
FROM failures UNPIVOT (failed_rows FOR check_name IN (COLUMNS(*)))
