SELECT min(product_category) AS product_category, sum(amount)::DECIMAL(20, 2) AS revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS revenue_share,
    (sum(revenue) OVER (ORDER BY revenue DESC, category_key NULLS LAST))::DOUBLE
        / nullif(sum(revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM (${folded_orders})
GROUP BY category_key
