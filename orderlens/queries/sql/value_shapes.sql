SELECT column_name,
    regexp_replace(regexp_replace(cell, '[0-9]', '9', 'g'), '[A-Za-z]+', 'A', 'g') AS shape,
    count(*) AS row_count, count(DISTINCT cell) AS distinct_values, min(cell) AS example
FROM (${staged_cells})
WHERE cell IS NOT NULL
    AND column_name IN ('order_date', 'ship_date', 'quantity', 'unit_price', 'total_price', 'zip_code')
GROUP BY ALL
