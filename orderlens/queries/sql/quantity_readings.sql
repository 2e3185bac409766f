-- Each readable quantity text in staging, with its number.
SELECT DISTINCT quantity AS raw, try_cast(trim(quantity, ' ') AS INTEGER) AS units
FROM raw_orders
WHERE regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+')
