-- The lower-case spellings of the standard order statuses.
SELECT standard, lower(standard) AS spelling
FROM unnest(['Delivered', 'In Transit', 'Cancelled', 'Shipped', 'Returned', 'Pending']) s(standard)
UNION ALL
SELECT 'Delivered', 'delivred'
