-- All unit and total prices of each category, in ascending order.
SELECT category_key, column_name, list(price ORDER BY price) AS prices
FROM (${folded_orders})
UNPIVOT (price FOR column_name IN (unit_price, total_price))
GROUP BY ALL
