-- Sales whose customer or product id is missing or not found in its domain.
WITH s AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS date,
         product_id, amount, customer_id,
         CASE WHEN customer_id IS NULL THEN 'missing'
              WHEN customer_id IN (SELECT customer_id FROM customer_profiles WHERE customer_id IS NOT NULL) THEN 'known'
              ELSE 'unknown' END AS customer_status,
         CASE WHEN product_id IS NULL THEN 'missing'
              WHEN product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'known'
              ELSE 'unknown' END AS product_status
  FROM purchases)
SELECT * FROM s WHERE customer_status <> 'known' OR product_status <> 'known'
