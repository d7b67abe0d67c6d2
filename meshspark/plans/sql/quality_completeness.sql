-- Share of non-NULL values per column of customer_profiles.
SELECT 'customer_id_completeness' AS metric, count(customer_id) / nullif(count(*), 0) AS value FROM customer_profiles
UNION ALL SELECT 'name_completeness', count(name) / nullif(count(*), 0) FROM customer_profiles
UNION ALL SELECT 'email_completeness', count(email) / nullif(count(*), 0) FROM customer_profiles
UNION ALL SELECT 'tier_completeness', count(tier) / nullif(count(*), 0) FROM customer_profiles
