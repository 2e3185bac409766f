-- The 15 order columns under the legacy rules.
WITH keyed AS (
    SELECT *, trim(order_id, ' ') AS o, trim(customer_id, ' ') AS c FROM raw_orders
),
pairs AS (
    SELECT o, c FROM keyed
    QUALIFY row_number() OVER (PARTITION BY lower(o), lower(c) ORDER BY o, c) = 1
),
suppliers AS (
    SELECT *, lower(rtrim(city, ' ')) AS spelling FROM keyed
    WHERE (o = '' OR order_id NOT LIKE ' %') AND (c = '' OR customer_id NOT LIKE ' %')
    QUALIFY row_number() OVER (
        PARTITION BY lower(o), lower(c)
        ORDER BY loaded_at DESC, order_id, customer_id, order_date, ship_date, product_id,
            product_category, product_name, quantity, unit_price, total_price, discount_code,
            payment_method, city, zip_code, order_status
    ) = 1
),
covered AS (
    SELECT s.spelling, arg_min(r.city, r.rule_id) FILTER (
        s.spelling LIKE replace(replace(lower(r.pattern), '!', '!!'), '_', '!_') ESCAPE '!'
    ) AS city
    FROM (SELECT DISTINCT spelling FROM suppliers) s
    JOIN city_rules r
        ON s.spelling >= lower(r.range_from) AND (r.range_to IS NULL OR s.spelling < lower(r.range_to))
    GROUP BY s.spelling
),
located AS (
    SELECT w.* REPLACE (if(v.spelling IS NULL, NULL, coalesce(v.city, w.city)) AS city)
    FROM suppliers w LEFT JOIN covered v ON v.spelling = w.spelling
),
prices AS (${legacy_price_readings})
SELECT k.o AS order_id, k.c AS customer_id, d.day AS order_date, d.day AS ship_date,
    nullif(trim(w.product_id, ' '), '') AS product_id,
    nullif(trim(w.product_category, ' '), '') AS product_category,
    nullif(trim(w.product_name, ' '), '') AS product_name,
    if(trim(w.quantity, ' ') = '', 0, q.units) AS quantity,
    unit.amount AS unit_price, total.amount AS total_price,
    CASE WHEN upper(rtrim(w.discount_code, ' ')) NOT IN ('', 'NA', 'NONE', 'NULL')
        THEN upper(w.discount_code)
    END AS discount_code,
    coalesce(p.standard, w.payment_method) AS payment_method,
    w.city, z.zip_code,
    coalesce(s.standard, w.order_status) AS order_status
FROM pairs k
LEFT JOIN located w ON lower(w.o) = lower(k.o) AND lower(w.c) = lower(k.c)
LEFT JOIN (${date_readings}) d ON d.raw = w.order_date
LEFT JOIN (${quantity_readings}) q ON q.raw = w.quantity
LEFT JOIN prices unit ON unit.raw = w.unit_price AND unit.column_name = 'unit_price'
LEFT JOIN prices total ON total.raw = w.total_price AND total.column_name = 'total_price'
LEFT JOIN (${payment_aliases}) p ON p.spelling = lower(rtrim(w.payment_method, ' '))
LEFT JOIN (${status_aliases}) s ON s.spelling = lower(rtrim(w.order_status, ' '))
LEFT JOIN (${listed_cities}) z ON z.city_key = lower(rtrim(w.city, ' '))
