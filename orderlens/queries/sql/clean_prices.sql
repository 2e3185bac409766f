WITH prices AS (${price_readings})
SELECT r.order_id, r.customer_id, r.unit_price AS raw_unit_price, r.total_price AS raw_total_price,
    unit.amount AS unit_price, total.amount AS total_price
FROM raw_orders r
LEFT JOIN prices unit ON unit.raw = r.unit_price
LEFT JOIN prices total ON total.raw = r.total_price
