-- Published sales joined with published customers on the exact customer id.
WITH s AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS date,
         product_id, amount, customer_id
  FROM purchases)
SELECT s.customer_id, s.date, s.product_id, s.amount, 'sales' AS domain,
       TIMESTAMP '2024-02-01 00:00:00' AS timestamp, c.name, c.email, c.tier,
       'customer' AS domain_right, TIMESTAMP '2024-02-01 00:00:00' AS timestamp_right
FROM s JOIN customer_profiles c ON s.customer_id = c.customer_id
