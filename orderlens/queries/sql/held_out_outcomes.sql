-- Whether each order that the risk model is not trained on has failed.
SELECT id,
    CASE WHEN status_key IN ('cancelled', 'returned', 'delivered')
        THEN status_key <> 'delivered'
    END AS failed
FROM (${folded_orders})
WHERE order_date >= '2023-07-01'
