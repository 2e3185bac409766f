SELECT * FROM raw_orders WHERE regexp_full_match(quantity, ' *-0*1 *')
