-- One row per city of the zip code list.
SELECT lower(rtrim(city, ' ')) AS city_key, min(city) AS city, min(zip_code) AS zip_code
FROM city_zip_mapping
WHERE city IS NOT NULL
GROUP BY 1
