WITH candidates AS (
    SELECT column_name, cell, translate(cell, '$,()', '') AS candidate
    FROM (${staged_cells})
    WHERE column_name IN ('unit_price', 'total_price') AND cell IS NOT NULL
)
SELECT column_name, cell AS problematic_value FROM (${plain_amounts}) WHERE amount IS NULL
