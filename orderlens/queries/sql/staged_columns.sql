-- The text columns of staging, in order.
SELECT column_name, ordinal_position::INTEGER AS ordinal_position
FROM unnest([
    'order_id', 'customer_id', 'order_date', 'ship_date', 'product_id', 'product_category',
    'product_name', 'quantity', 'unit_price', 'total_price', 'discount_code', 'payment_method',
    'city', 'zip_code', 'order_status'
]) WITH ORDINALITY c(column_name, ordinal_position)
