-- Every name resolved to its first entry, with its number of registrations.
SELECT name, min(entry_seq) AS entry_seq, arg_min(domain, entry_seq) AS domain,
       arg_min(access_policies, entry_seq) AS access_policies, count(*)::BIGINT AS registrations
FROM data_products GROUP BY name
