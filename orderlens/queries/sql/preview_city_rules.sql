SELECT min(trim(r.city, ' ')) AS original, min(c.city) AS cleaned, c.batch, c.rule_id,
    count(*) AS row_count
FROM raw_orders r
JOIN (${city_readings}) c ON c.raw = r.city
WHERE c.city IS NOT NULL
GROUP BY lower(trim(r.city, ' ')), c.batch, c.rule_id
