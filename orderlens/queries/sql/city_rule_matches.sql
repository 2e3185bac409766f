-- Every pair of a staged city spelling and a rule that applies to it.
SELECT s.spelling, r.*
FROM (SELECT DISTINCT lower(trim(city, ' ')) AS spelling FROM raw_orders) s
JOIN city_rules r
    ON s.spelling <> ''
    AND s.spelling >= lower(r.range_from)
    AND (r.range_to IS NULL OR s.spelling < lower(r.range_to))
    AND s.spelling LIKE replace(replace(lower(r.pattern), '!', '!!'), '_', '!_') ESCAPE '!'
