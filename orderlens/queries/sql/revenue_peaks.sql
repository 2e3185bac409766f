WITH totals AS (${monthly_revenue}),
calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM totals
),
series AS (
    SELECT order_month, coalesce(revenue, 0)::DECIMAL(20, 2) AS revenue
    FROM calendar LEFT JOIN totals USING (order_month)
)
SELECT order_month, revenue, (revenue - lag(revenue) OVER w)::DECIMAL(21, 2) AS revenue_change,
    coalesce(revenue > lag(revenue) OVER w AND revenue > lead(revenue) OVER w, FALSE) AS is_peak
FROM series
WINDOW w AS (ORDER BY order_month)
