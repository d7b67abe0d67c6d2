-- Every (search text, matching entry) pair.
SELECT t.term, d.entry_seq, d.name
FROM (VALUES ('sales'), ('Sales'), ('team'), ('%'), ('orders_1'), ('')) t(term), data_products d
WHERE coalesce(contains(d.name, t.term), false) OR coalesce(contains(d.description, t.term), false)
   OR coalesce(contains(d.domain, t.term), false)
