-- The price preview of every staged row.
WITH candidates AS (SELECT *, translate(total_price, '$,()', '') AS candidate FROM raw_orders)
SELECT order_id, unit_price,
    replace(regexp_replace(translate(unit_price, '$,()', ''), '[Uu][Ss][Dd]', '', 'g'), '.', '') AS clean_unit,
    total_price,
    replace(regexp_replace(candidate, '[Uu][Ss][Dd]', '', 'g'), '.', '') AS clean_total,
    if(total_price[1] = '(', -amount, amount) AS signed_total
FROM (${plain_amounts})
