-- (user, entry) pairs where a team equals the domain or a role is among the policies.
WITH teams AS (SELECT id, unnest(teams) AS k FROM users),
     roles AS (SELECT id, unnest(roles) AS k FROM users),
     pol AS (SELECT entry_seq, name, domain, unnest(access_policies) AS k FROM data_products)
SELECT DISTINCT user_id, entry_seq, name, domain FROM (
  SELECT t.id AS user_id, d.entry_seq, d.name, d.domain FROM teams t JOIN data_products d ON t.k = d.domain
  UNION ALL
  SELECT r.id, p.entry_seq, p.name, p.domain FROM roles r JOIN pol p ON r.k = p.k)
