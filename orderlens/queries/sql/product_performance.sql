SELECT (row_number() OVER (ORDER BY sum(amount) DESC, product_key NULLS LAST))::INTEGER AS place,
    min(product_id) AS product_id, min(product_name) AS product_name,
    coalesce(sum(quantity), 0)::BIGINT AS units, sum(amount)::DECIMAL(20, 2) AS revenue
FROM (${folded_orders})
GROUP BY product_key
QUALIFY place <= 20
