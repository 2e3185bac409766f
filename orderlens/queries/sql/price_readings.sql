-- Each price text in staging, with its amount under the corrected rules.
WITH texts AS (SELECT unit_price AS raw FROM raw_orders UNION SELECT total_price FROM raw_orders),
parts AS (
    SELECT raw,
        replace(regexp_replace(replace(raw, '$', ''), '[Uu][Ss][Dd]', '', 'g'), ' ', '') AS bare,
        CASE WHEN bare LIKE '(%)' THEN bare[2:-2] WHEN bare LIKE '-%' THEN bare[2:] ELSE bare END AS body,
        translate(body, '.,', '') AS digits,
        CASE
            WHEN regexp_full_match(body, '\d+') THEN digits || '00'
            WHEN regexp_full_match(body, '(\d+|\d{1,3}([.,]\d{3})+)[.,]\d') THEN digits || '0'
            WHEN regexp_full_match(body, '(\d+|\d{1,3}([.,]\d{3})+)[.,]\d\d') THEN digits
            WHEN regexp_full_match(body, '[1-9]\d{0,2}((\.\d{3})+|(,\d{3})+)') THEN digits || '00'
        END AS cent_digits,
        try_cast(cent_digits AS BIGINT) AS cents
    FROM texts
)
SELECT raw, (if(body = bare, cents, -cents) * 0.01)::DECIMAL(10, 2) AS amount
FROM parts
WHERE cents < 10000000000
