-- Distinct values (NULL as one value) per row, per column of customer_profiles.
SELECT 'customer_id_uniqueness' AS metric,
       (count(DISTINCT customer_id) + (count(*) > count(customer_id))::INT) / nullif(count(*), 0) AS value
FROM customer_profiles
UNION ALL SELECT 'name_uniqueness', (count(DISTINCT name) + (count(*) > count(name))::INT) / nullif(count(*), 0) FROM customer_profiles
UNION ALL SELECT 'email_uniqueness', (count(DISTINCT email) + (count(*) > count(email))::INT) / nullif(count(*), 0) FROM customer_profiles
UNION ALL SELECT 'tier_uniqueness', (count(DISTINCT tier) + (count(*) > count(tier))::INT) / nullif(count(*), 0) FROM customer_profiles
