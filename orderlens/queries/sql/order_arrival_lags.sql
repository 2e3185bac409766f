WITH per_load AS (
    SELECT * FROM (${keyed_staging})
    WHERE loaded_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY o, c, loaded_at
        ORDER BY order_id, customer_id, order_date, ship_date, product_id, product_category,
            product_name, quantity, unit_price, total_price
    ) = 1
),
changes AS (
    SELECT o, c, loaded_at, d.day, date_trunc('month', d.day)::DATE AS order_month
    FROM per_load r
    LEFT JOIN (${date_readings}) d ON d.raw = r.order_date
    LEFT JOIN (${price_readings}) p ON p.raw = r.total_price
    WINDOW timeline AS (PARTITION BY o, c ORDER BY loaded_at)
    QUALIFY order_month IS DISTINCT FROM lag(order_month) OVER timeline
        OR p.amount IS DISTINCT FROM lag(p.amount) OVER timeline
),
settled AS (
    SELECT order_month, day > loaded_at::DATE AS future, day < began AS earlier,
        CASE WHEN NOT future AND NOT earlier THEN loaded_at::DATE - day END AS days
    FROM changes, (SELECT min(loaded_at)::DATE AS began FROM raw_orders)
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY o, c)
)
SELECT order_month, count(days) AS orders, count(*) FILTER (days > 14) AS late_orders,
    list(days ORDER BY days)[(count(days) + 1) // 2]::INTEGER AS median_days,
    list(days ORDER BY days)[(99 * count(days) + 99) // 100]::INTEGER AS p99_days,
    max(days)::INTEGER AS max_days,
    count(*) FILTER (future) AS dated_after_load,
    count(*) FILTER (earlier) AS dated_before_staging
FROM settled
WHERE order_month IS NOT NULL
GROUP BY order_month
