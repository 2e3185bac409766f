WITH sides AS (
    SELECT order_date, total_price, FALSE AS corrected FROM (${legacy_clean_orders})
    UNION ALL SELECT order_date, total_price, TRUE FROM (${clean_orders_with_audit})
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
    count(*) FILTER (NOT corrected) AS rows_before,
    count(*) FILTER (corrected) AS rows_after,
    coalesce(sum(total_price) FILTER (NOT corrected), 0)::DECIMAL(20, 2) AS revenue_before,
    coalesce(sum(total_price) FILTER (corrected), 0)::DECIMAL(20, 2) AS revenue_after,
    (revenue_after - revenue_before)::DECIMAL(21, 2) AS revenue_change
FROM sides
GROUP BY 1
