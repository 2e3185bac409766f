SELECT id, product_name, unit_price, quantity, total_price
FROM published_orders
WHERE lower(rtrim(product_name, ' ')) = 'quolm headset 215'
