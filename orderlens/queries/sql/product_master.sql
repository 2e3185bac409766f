WITH products AS (
    SELECT *, lower(product_id) AS product_key FROM (${clean_products}) WHERE product_id IS NOT NULL
),
categories AS (
    SELECT product_key, lower(product_category) AS folded, min(product_category) AS spelling
    FROM products WHERE product_category IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY count(*) DESC, folded) = 1
),
names AS (
    SELECT product_key, lower(product_name) AS folded, min(product_name) AS spelling
    FROM products WHERE product_name IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY count(*) DESC, folded) = 1
)
SELECT min(p.product_id) AS product_id, c.spelling AS product_category, n.spelling AS product_name,
    count(*) AS row_count,
    count(DISTINCT lower(p.product_category)) AS category_count,
    count(DISTINCT lower(p.product_name)) AS name_count
FROM products p
LEFT JOIN categories c USING (product_key)
LEFT JOIN names n USING (product_key)
GROUP BY product_key, c.spelling, n.spelling
