SELECT column_name, total_records, filled_records, total_records - filled_records AS null_records
FROM (SELECT count(*) AS total_records, count(COLUMNS(* EXCLUDE (id, created_at))) FROM published_orders)
UNPIVOT (filled_records FOR column_name IN (COLUMNS(* EXCLUDE (total_records))))
