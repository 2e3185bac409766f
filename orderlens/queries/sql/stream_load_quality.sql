SELECT r.loaded_at::DATE AS load_day, count(*) AS row_count,
    count(*) - count(*) FILTER (trim(order_id, ' ') <> '' AND trim(customer_id, ' ') <> '') AS missing_key_rows,
    count(*) - count(d.day) AS no_date_rows,
    count(*) - count(p.amount) AS no_total_rows
FROM raw_orders r
LEFT JOIN (${date_readings}) d ON d.raw = r.order_date
LEFT JOIN (${price_readings}) p ON p.raw = r.total_price
GROUP BY 1
