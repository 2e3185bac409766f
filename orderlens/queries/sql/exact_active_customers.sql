-- The distinct orders and customers of each month and year, and overall.
WITH periods AS (
    SELECT *, unnest(['month', 'year', 'all']) AS grain,
        unnest([order_month, date_trunc('year', order_date)::DATE, NULL]) AS period_start
    FROM (${folded_orders})
    WHERE order_date IS NOT NULL
)
SELECT grain, period_start, count(DISTINCT order_key) AS orders,
    count(DISTINCT customer_key) AS customers
FROM periods
GROUP BY ALL
