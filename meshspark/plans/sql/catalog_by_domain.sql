-- Entries of the 'finance' domain.
SELECT entry_seq, name, domain, owner FROM data_products WHERE domain = 'finance'
