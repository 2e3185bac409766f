WITH delays AS (
    SELECT order_month, category_key, ship_date - order_date AS days
    FROM (${folded_orders})
    WHERE ship_date >= order_date
)
SELECT order_month, category_key AS product_category, count(*) AS row_count, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2]::INTEGER AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10]::INTEGER AS p90_days,
    max(days)::INTEGER AS max_days
FROM delays
GROUP BY order_month, category_key
