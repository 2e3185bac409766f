-- The named production rows that the category model is not trained on.
SELECT id, category_key AS product_category
FROM (${folded_orders})
WHERE product_name IS NOT NULL AND (category_key IS NULL OR created_at >= '2023-07-01')
