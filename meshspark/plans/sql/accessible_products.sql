-- Entries the user with role 'sales' and team 'sales-team' may read.
SELECT entry_seq, name, domain FROM data_products
WHERE domain = 'sales-team' OR coalesce(list_contains(access_policies, 'sales'), false)
