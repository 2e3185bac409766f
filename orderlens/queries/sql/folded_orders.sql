-- The production rows, with their texts in the form in which reports compare them.
SELECT *,
    date_trunc('month', order_date)::DATE AS order_month,
    coalesce(total_price, 0) AS amount,
    lower(rtrim(order_id, ' ')) AS order_key,
    lower(rtrim(customer_id, ' ')) AS customer_key,
    lower(rtrim(product_id, ' ')) AS product_key,
    lower(rtrim(product_category, ' ')) AS category_key,
    lower(rtrim(order_status, ' ')) AS status_key,
    lower(rtrim(payment_method, ' ')) AS payment_key,
    lower(rtrim(city, ' ')) AS city_key
FROM published_orders
