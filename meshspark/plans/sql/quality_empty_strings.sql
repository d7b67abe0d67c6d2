-- Share of empty strings per column of customer_profiles.
SELECT 'customer_id_empty_strings' AS metric, count_if(customer_id = '') / nullif(count(*), 0) AS value FROM customer_profiles
UNION ALL SELECT 'name_empty_strings', count_if(name = '') / nullif(count(*), 0) FROM customer_profiles
UNION ALL SELECT 'email_empty_strings', count_if(email = '') / nullif(count(*), 0) FROM customer_profiles
UNION ALL SELECT 'tier_empty_strings', count_if(tier = '') / nullif(count(*), 0) FROM customer_profiles
