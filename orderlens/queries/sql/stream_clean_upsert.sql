SELECT * EXCLUDE (data_quality_flags) FROM (${clean_orders_with_audit})
