-- The true revenue of every forecast category and month.
WITH facts AS (${folded_orders}),
forecast AS (
    SELECT DISTINCT category_key AS c, make_date(2023, unnest(range(7, 13)), 1) AS m
    FROM facts
    WHERE order_date < '2023-07-01'
)
SELECT c AS product_category, m AS order_month, coalesce(sum(amount), 0) AS actual_revenue
FROM forecast
LEFT JOIN facts ON category_key IS NOT DISTINCT FROM c AND order_month = m
GROUP BY c, m
