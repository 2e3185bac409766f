SELECT min(unit_price) AS unit_price, count(*) AS frequency,
    rank() OVER (ORDER BY count(*) DESC) AS frequency_rank
FROM raw_orders r
GROUP BY lower(rtrim(r.unit_price, ' '))
