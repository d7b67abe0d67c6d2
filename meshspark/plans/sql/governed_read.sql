-- Sales rows stamped with their domain and the publication time.
SELECT CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS date,
       product_id, amount, customer_id, 'sales' AS domain, TIMESTAMP '2024-02-01 00:00:00' AS timestamp
FROM purchases
