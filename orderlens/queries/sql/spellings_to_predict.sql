-- Every staged or hand-judged spelling, in lower case.
SELECT DISTINCT lower(trim(city, ' ')) AS spelling
FROM (SELECT city FROM raw_orders UNION SELECT spelling FROM city_reviews)
WHERE spelling <> ''
