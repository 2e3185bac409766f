WITH priced AS (SELECT * FROM (${folded_orders}) WHERE product_id IS NOT NULL AND unit_price > 0),
medians AS (
    SELECT product_key, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_key HAVING count(*) >= 5
)
SELECT id, product_id, unit_price, median_price
FROM priced JOIN medians USING (product_key)
WHERE unit_price >= 10 * median_price OR 10 * unit_price <= median_price
