SELECT order_id, customer_id, discount_code AS raw_discount_code,
    CASE WHEN upper(trim(discount_code, ' ')) NOT IN ('', 'NA', 'NONE', 'NULL')
        THEN upper(trim(discount_code, ' '))
    END AS discount_code
FROM raw_orders
