WITH facts AS (${folded_orders}),
labelled AS (
    SELECT 'month' AS panel, strftime(order_date, '%Y-%m') AS spelling, * FROM facts
    UNION ALL SELECT 'category', product_category, * FROM facts
    UNION ALL SELECT 'status', order_status, * FROM facts
    UNION ALL SELECT 'payment', payment_method, * FROM facts
    UNION ALL SELECT 'kpi', 'all', * FROM facts
    UNION ALL BY NAME SELECT 'kpi' AS panel, 'all' AS spelling, 0 AS amount
)
SELECT panel, min(spelling) AS label, sum(amount)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT order_key) AS orders, count(DISTINCT customer_key) AS customers,
    revenue::DOUBLE / nullif(orders, 0) AS aov
FROM labelled
GROUP BY panel, lower(rtrim(spelling, ' '))
