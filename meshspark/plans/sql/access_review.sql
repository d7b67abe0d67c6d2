-- Distinct users that each catalog entry lets in by team, by role and in all.
WITH t AS (SELECT id, unnest(teams) AS k FROM users),
r AS (SELECT id, unnest(roles) AS k FROM users),
p AS (SELECT entry_seq, unnest(access_policies) AS k FROM data_products),
g AS (
  SELECT entry_seq, id, true AS team FROM t JOIN data_products ON k = domain
  UNION ALL
  SELECT entry_seq, id, false FROM r JOIN p USING (k))
SELECT entry_seq, name, domain, count(DISTINCT id) FILTER (team) AS by_team, count(DISTINCT id) FILTER (NOT team) AS by_role,
       count(DISTINCT id) AS readers
FROM data_products LEFT JOIN g USING (entry_seq) GROUP BY ALL
