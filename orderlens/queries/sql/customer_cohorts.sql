WITH facts AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_key) AS cohort_month
    FROM (${folded_orders})
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_key) AS size FROM facts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
    count(DISTINCT customer_key) AS customers, customers / size AS retention,
    sum(amount)::DECIMAL(20, 2) AS revenue
FROM facts JOIN sizes USING (cohort_month)
GROUP BY cohort_month, order_month, size
