WITH facts AS (SELECT * FROM (${folded_orders}) WHERE order_date IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_day
    FROM facts
),
counted AS (
    SELECT order_date + unnest(range(30))::INTEGER AS order_day, order_date, amount, customer_key
    FROM facts
)
SELECT order_day,
    coalesce(sum(amount) FILTER (order_date = order_day), 0)::DECIMAL(20, 2) AS revenue,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue_30d,
    count(DISTINCT customer_key) AS customers_30d
FROM calendar LEFT JOIN counted USING (order_day)
GROUP BY order_day
