WITH facts AS (
    SELECT order_key,
        CASE
            WHEN payment_key = 'cash on delivery' THEN 'cash'
            WHEN payment_key IN (SELECT lower(standard) FROM (${payment_aliases})) THEN 'digital'
            ELSE 'unknown'
        END AS channel
    FROM (${folded_orders})
)
SELECT channel, count(DISTINCT order_key) AS orders,
    orders / nullif(sum(orders) OVER (), 0) AS order_share
FROM facts
GROUP BY channel
