SELECT id, quantity, unit_price, total_price,
    (quantity::HUGEINT * unit_price)::DECIMAL(21, 2) AS expected_total,
    CASE
        WHEN total_price = -expected_total THEN 'sign'
        WHEN abs(total_price - expected_total) = 0.01 THEN 'rounding'
        ELSE 'amount'
    END AS mismatch
FROM published_orders
WHERE total_price <> expected_total
