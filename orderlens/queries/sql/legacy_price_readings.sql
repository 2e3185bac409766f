-- Each price text in staging, with its amount as a unit price and as a total under the legacy rules.
WITH texts AS (SELECT unit_price AS raw FROM raw_orders UNION SELECT total_price FROM raw_orders),
stripped AS (
    SELECT raw, regexp_replace(translate(raw, '$,()', ''), '[Uu][Ss][Dd]', '', 'g') AS bare FROM texts
),
candidates AS (
    SELECT raw, 'unit_price' AS column_name,
        if(regexp_matches(raw, '(?s)\..*,'), replace(bare, '.', ''), bare) AS candidate
    FROM stripped
    UNION ALL
    SELECT raw, 'total_price', if(len(string_split(raw, '.')) > 2, replace(bare, '.', ''), bare)
    FROM stripped
)
SELECT raw, column_name, if(raw[1] = '(', -amount, amount) AS amount
FROM (${plain_amounts})
