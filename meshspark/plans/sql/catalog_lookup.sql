-- The first registered entry named 'sales'.
SELECT entry_seq, name, domain, owner, description, access_policies FROM data_products
WHERE name = 'sales' ORDER BY entry_seq LIMIT 1
