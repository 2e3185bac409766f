-- Each date text in staging, with the day it means.
WITH texts AS (SELECT order_date AS raw FROM raw_orders UNION SELECT ship_date FROM raw_orders),
parts AS (
    SELECT raw, trim(raw, ' ') AS t,
        CASE
            WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
            WHEN regexp_full_match(t, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(t, '%Y-%m-%d')
            WHEN regexp_full_match(t, '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(t, '%Y/%m/%d')
            WHEN regexp_full_match(t, '[A-Za-z]{3} \d{1,2}, \d{4}') THEN try_strptime(t, '%b %d, %Y')
            WHEN regexp_full_match(t, '[A-Za-z]+ \d{1,2}, \d{4}') THEN try_strptime(t, '%B %d, %Y')
        END::DATE AS parsed
    FROM texts
)
SELECT raw, parsed AS day FROM parts WHERE parsed >= DATE '0001-01-01'
