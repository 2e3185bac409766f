-- The rows of every value in the columns that are watched for frequent values.
SELECT column_name, lower(rtrim(cell, ' ')) AS folded, count(*) AS row_count
FROM (${staged_cells})
WHERE cell IS NOT NULL
    AND column_name IN ('order_id', 'customer_id', 'product_id', 'total_price', 'city')
GROUP BY ALL
