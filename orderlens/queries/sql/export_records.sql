-- Every export line that is not skipped, as its fields or as a bad line.
WITH lines AS (
    SELECT file_name, line_text,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){15}') AS good,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted,
        if(good, [nullif(if(q[1] = '"', replace(q[2:-2], '""', '"'), q), '') FOR q IN quoted], NULL) AS f
    FROM export_lines
    WHERE line_text <> ''
        AND if(line_text[1] = chr(65279), line_text[2:], line_text)
            <> (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM (${staged_columns}))
)
SELECT file_name, f[1] AS order_id, f[2] AS customer_id, f[3] AS order_date, f[4] AS ship_date,
    f[5] AS product_id, f[6] AS product_category, f[7] AS product_name, f[8] AS quantity,
    f[9] AS unit_price, f[10] AS total_price, f[11] AS discount_code, f[12] AS payment_method,
    f[13] AS city, f[14] AS zip_code, f[15] AS order_status, if(good, NULL, line_text) AS bad_line
FROM lines
