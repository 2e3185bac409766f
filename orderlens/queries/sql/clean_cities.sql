SELECT r.order_id, r.customer_id, r.city AS raw_city, c.city
FROM raw_orders r
LEFT JOIN (${city_readings}) c ON c.raw = r.city
