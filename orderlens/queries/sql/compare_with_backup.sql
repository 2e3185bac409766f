WITH compared AS (
    SELECT id, concat_ws(',',
        if(p.order_id IS DISTINCT FROM b.order_id, 'order_id', NULL),
        if(p.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
        if(p.order_date IS DISTINCT FROM b.order_date::DATE, 'order_date', NULL),
        if(p.ship_date IS DISTINCT FROM b.ship_date::DATE, 'ship_date', NULL),
        if(p.product_id IS DISTINCT FROM b.product_id, 'product_id', NULL),
        if(p.product_category IS DISTINCT FROM b.product_category, 'product_category', NULL),
        if(p.product_name IS DISTINCT FROM b.product_name, 'product_name', NULL),
        if(p.quantity IS DISTINCT FROM b.quantity, 'quantity', NULL),
        if(p.unit_price IS DISTINCT FROM b.unit_price, 'unit_price', NULL),
        if(p.total_price IS DISTINCT FROM b.total_price, 'total_price', NULL),
        if(p.discount_code IS DISTINCT FROM b.discount_code, 'discount_code', NULL),
        if(p.payment_method IS DISTINCT FROM b.payment_method, 'payment_method', NULL),
        if(p.city IS DISTINCT FROM b.city, 'city', NULL),
        if(p.zip_code IS DISTINCT FROM b.zip_code, 'zip_code', NULL),
        if(p.order_status IS DISTINCT FROM b.order_status, 'order_status', NULL)
    ) AS changed_columns
    FROM published_orders p JOIN orders_backup b USING (id)
)
SELECT id, 'changed' AS change_kind, changed_columns FROM compared WHERE changed_columns <> ''
UNION ALL SELECT id, 'added', NULL FROM published_orders ANTI JOIN orders_backup USING (id)
UNION ALL SELECT id, 'removed', NULL FROM orders_backup ANTI JOIN published_orders USING (id)
