SELECT min(product_category) AS product_category,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(20, 2) AS gross_revenue,
    coalesce(-sum(amount) FILTER (amount < 0), 0)::DECIMAL(20, 2) AS refunds,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_refunded,
    refunds::DOUBLE / nullif(gross_revenue, 0)::DOUBLE AS refund_rate
FROM (${folded_orders})
GROUP BY category_key
