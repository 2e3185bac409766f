WITH staged_after AS (${load_staging}),
merged AS (WITH raw_orders AS (FROM staged_after) SELECT * FROM (${merged_orders})),
figures_after AS (WITH published_orders AS (FROM merged) SELECT * FROM (${refresh_dashboard}))
SELECT a.*, b.revenue AS previous_revenue
FROM figures_after a
LEFT JOIN (${refresh_dashboard}) b
    ON a.panel = b.panel AND lower(rtrim(a.label, ' ')) IS NOT DISTINCT FROM lower(rtrim(b.label, ' '))
