WITH cells AS (SELECT *, TRUE AS present FROM (${staged_cells}))
SELECT column_name, ordinal_position, 'string' AS data_type,
    count(present) AS total_rows,
    count(present) - count(cell) AS null_rows,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_rows,
    count(DISTINCT lower(rtrim(cell, ' '))) AS distinct_values,
    max(length(cell))::INTEGER AS max_length,
    count(*) FILTER (length(cell) > 200) AS over_width_rows
FROM (${staged_columns})
LEFT JOIN cells USING (column_name)
GROUP BY column_name, ordinal_position
