WITH listed AS (
    SELECT lower(rtrim(c.city, ' ')) AS city, c.zip_code,
        lower(nullif(trim(r.zip_code, ' '), '')) AS exported
    FROM raw_orders r
    JOIN (${city_readings}) c ON c.raw = r.city
    WHERE c.zip_code IS NOT NULL
)
SELECT city, zip_code,
    count(*) FILTER (exported IS NULL) AS missing_rows,
    count(*) FILTER (exported = lower(trim(zip_code, ' '))) AS agreeing_rows,
    count(*) FILTER (exported <> lower(trim(zip_code, ' '))) AS differing_rows,
    count(DISTINCT exported) AS distinct_zips
FROM listed
GROUP BY city, zip_code
