SELECT lower(c.city) AS city, count(*) AS row_count,
    min(r.loaded_at) AS first_loaded_at, max(r.loaded_at) AS last_loaded_at
FROM raw_orders r
JOIN (${city_readings}) c ON c.raw = r.city
WHERE c.city IS NOT NULL AND NOT c.is_known
GROUP BY 1
