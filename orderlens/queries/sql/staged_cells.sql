-- One row per text cell of staging.
SELECT column_name, cell
FROM (SELECT * EXCLUDE (loaded_at) FROM raw_orders)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
