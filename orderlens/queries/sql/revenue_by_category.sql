SELECT min(product_category) AS product_category, sum(amount)::DECIMAL(20, 2) AS revenue,
    (rank() OVER (ORDER BY sum(amount) DESC))::INTEGER AS revenue_rank
FROM (${folded_orders})
GROUP BY category_key
