-- Existing entries plus the six platform products numbered after the largest entry_seq.
SELECT entry_seq, name, domain, access_policies FROM data_products
UNION ALL
SELECT (SELECT max(entry_seq) FROM data_products) + v.ordinal, v.name, v.domain, [v.domain, 'analytics']
FROM (VALUES (1, 'sales', 'sales'), (2, 'customer', 'customer'), (3, 'product', 'product'),
             (4, 'daily_sales', 'sales'), (5, 'customer_tiers', 'customer'),
             (6, 'products_by_category', 'product')) v(ordinal, name, domain)
