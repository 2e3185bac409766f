WITH counted AS (
    SELECT lower(rtrim(total_price, ' ')) AS folded, min(total_price) AS spelling, count(*) AS frequency
    FROM raw_orders
    GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY frequency DESC, folded NULLS FIRST))::INTEGER AS place,
    spelling AS total_price, frequency
FROM counted
QUALIFY place <= 20
