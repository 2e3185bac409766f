-- The production rows after a merge, without the ids and times that the run assigns.
WITH clean AS (
    SELECT * EXCLUDE (loaded_at, data_quality_flags) FROM (${clean_orders_with_audit})
    WHERE data_quality_flags IS NULL
),
paired AS (
    SELECT p.id, p AS old, c AS new, c.order_id IS NOT NULL AS staged
    FROM published_orders p
    FULL JOIN clean c
        ON lower(c.order_id) = lower(trim(p.order_id, ' '))
        AND lower(c.customer_id) = lower(trim(p.customer_id, ' '))
)
SELECT old.* EXCLUDE (id, created_at), id AS published_id, 'kept' AS merge_action
FROM paired WHERE NOT staged
UNION ALL
SELECT old.order_id, old.customer_id, new.* EXCLUDE (order_id, customer_id), id, 'updated'
FROM paired WHERE staged AND id IS NOT NULL
UNION ALL
SELECT new.*, NULL, 'inserted' FROM paired WHERE id IS NULL
