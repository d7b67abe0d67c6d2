-- Entries whose name, description or domain contains 'sales' (case-sensitive).
SELECT entry_seq, name, domain, description FROM data_products
WHERE coalesce(contains(name, 'sales'), false) OR coalesce(contains(description, 'sales'), false)
   OR coalesce(contains(domain, 'sales'), false)
