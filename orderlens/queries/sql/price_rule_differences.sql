SELECT c.column_name,
    CASE
        WHEN corrected.amount IS NULL AND legacy.amount IS NULL THEN 'neither'
        WHEN legacy.amount IS NULL THEN 'only corrected'
        WHEN corrected.amount IS NULL THEN 'only as written'
        WHEN corrected.amount = legacy.amount THEN 'same'
        ELSE 'different'
    END AS outcome,
    count(*) AS row_count,
    coalesce(sum(corrected.amount), 0)::DECIMAL(20, 2) AS corrected_sum,
    coalesce(sum(legacy.amount), 0)::DECIMAL(20, 2) AS as_written_sum
FROM (${staged_cells}) c
LEFT JOIN (${price_readings}) corrected ON corrected.raw = c.cell
LEFT JOIN (${legacy_price_readings}) legacy ON legacy.raw = c.cell AND legacy.column_name = c.column_name
WHERE c.column_name IN ('unit_price', 'total_price')
GROUP BY 1, 2
