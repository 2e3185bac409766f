-- Each city text in staging, with the clean city, the winning rule and the listed zip code.
WITH winners AS (
    SELECT * FROM (${city_rule_matches})
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY rule_id) = 1
),
cleaned AS (
    SELECT t.raw, coalesce(w.city, nullif(trim(t.raw, ' '), '')) AS city, w.rule_id, w.batch
    FROM (SELECT DISTINCT city AS raw FROM raw_orders) t
    LEFT JOIN winners w ON w.spelling = lower(trim(t.raw, ' '))
)
SELECT c.*, k.zip_code, k.city IS NOT NULL AS is_known
FROM cleaned c
LEFT JOIN (${listed_cities}) k ON k.city_key = lower(rtrim(c.city, ' '))
