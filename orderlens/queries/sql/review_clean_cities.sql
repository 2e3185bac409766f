SELECT min(c.city) AS city, count(*) AS row_count, count(DISTINCT r.city) AS raw_spellings,
    coalesce(bool_or(c.is_known), FALSE) AS is_known
FROM raw_orders r
LEFT JOIN (${city_readings}) c ON c.raw = r.city
GROUP BY lower(c.city)
