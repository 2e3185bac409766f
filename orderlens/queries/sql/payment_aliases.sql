-- The lower-case spellings of the standard payment methods.
SELECT standard, unnest(list_append(aliases, lower(standard))) AS spelling
FROM (VALUES
    ('Apple Pay', ['applepay']),
    ('Bank Transfer', ['banktransfer']),
    ('Cash on Delivery', ['cashondelivery', 'cod']),
    ('Credit Card', ['creditcard', 'cc']),
    ('Debit Card', ['debitcard']),
    ('Google Pay', ['googlepay']),
    ('Mobile Money', ['mobilemoney', 'momo']),
    ('PayPal', ['pay pal'])
) methods(standard, aliases)
