SELECT product_id, product_category, product_name
FROM raw_orders
QUALIFY row_number() OVER (
    PARTITION BY lower(rtrim(product_id, ' ')), lower(rtrim(product_category, ' ')),
        lower(rtrim(product_name, ' '))
    ORDER BY product_id, product_category, product_name
) = 1
