SELECT date_trunc('month', d.day)::DATE AS order_month, count(*) AS row_count,
    coalesce(sum(p.amount), 0)::DECIMAL(20, 2) AS revenue
FROM (${latest_order_rows}) w
LEFT JOIN (${date_readings}) d ON d.raw = w.order_date
LEFT JOIN (${price_readings}) p ON p.raw = w.total_price
GROUP BY 1
