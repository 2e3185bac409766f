WITH worded AS (
    SELECT city AS raw, regexp_extract_all(lower(city), '[^ ,.()-]+') AS words
    FROM (SELECT city FROM raw_orders UNION SELECT city FROM city_zip_mapping)
    WHERE len(words) > 0
),
names AS (
    SELECT raw, if(len(words) > 1 AND words[-1] SIMILAR TO '[a-z]{2}', words[:-2], words) AS kept,
        array_to_string(kept, ' ') AS name,
        array_to_string([upper(word[1]) || word[2:] FOR word IN kept], ' ') AS capitalised
    FROM worded
),
known AS (
    SELECT name, max(city) AS city, min(zip_code) AS zip_code
    FROM city_zip_mapping JOIN names ON raw = city
    GROUP BY name
),
typos AS (
    SELECT typo, min(name) AS meant
    FROM (
        SELECT name, unnest([
            name[:i - 1] || name[i + 1] || name[i] || name[i + 2:],
            name[:i - 1] || name[i + 1:],
            name[:i] || name[i:]
        ]) AS typo
        FROM (SELECT name, unnest(range(1, length(name) + 1)) AS i FROM known)
    )
    GROUP BY typo
    HAVING count(DISTINCT name) = 1
)
SELECT r.order_id, r.customer_id, r.city AS raw_city, coalesce(k.city, n.capitalised) AS city,
    k.zip_code,
    CASE
        WHEN n.name IS NULL THEN 'missing'
        WHEN n.name = k.name THEN 'known'
        WHEN k.name IS NOT NULL THEN 'repaired'
        ELSE 'unknown'
    END AS outcome
FROM raw_orders r
LEFT JOIN names n ON n.raw = r.city
LEFT JOIN known exact ON exact.name = n.name
LEFT JOIN typos t ON t.typo = n.name
LEFT JOIN known k ON k.name = coalesce(exact.name, t.meant)
