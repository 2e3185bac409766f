-- Each non-blank staged city in lower case, with its rows.
SELECT lower(trim(city, ' ')) AS spelling, count(*) AS row_count
FROM raw_orders
WHERE trim(city, ' ') <> ''
GROUP BY 1
