SELECT p.id, p.city, coalesce(k.zip_code, p.zip_code) AS zip_code, k.zip_code IS NOT NULL AS mapped
FROM published_orders p
LEFT JOIN (${listed_cities}) k ON k.city_key = lower(rtrim(p.city, ' '))
