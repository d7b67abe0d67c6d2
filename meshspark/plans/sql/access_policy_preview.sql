-- Pairs granted by a team named '<domain>-team', without those of the domain policy.
WITH u AS (SELECT id AS user_id, unnest(teams) AS team FROM users),
r AS (SELECT id AS user_id, unnest(roles) AS role FROM users),
p AS (SELECT entry_seq, unnest(access_policies) AS role FROM data_products)
SELECT DISTINCT user_id, entry_seq, name, domain FROM u JOIN data_products ON team = domain || '-team'
WHERE (user_id, entry_seq) NOT IN (SELECT user_id, entry_seq FROM u JOIN data_products ON team = domain)
  AND (user_id, entry_seq) NOT IN (SELECT user_id, entry_seq FROM r JOIN p USING (role))
