WITH facts AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
    FROM (${folded_orders})
    WHERE customer_key IS NOT NULL
)
SELECT customer_key AS customer_id, count(DISTINCT order_key) AS orders,
    sum(amount)::DECIMAL(20, 2) AS revenue,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(DISTINCT order_date) AS active_days, nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM facts
GROUP BY customer_key
