-- Customer rows stamped with their domain and the publication time.
SELECT customer_id, name, email, tier, 'customer' AS domain, TIMESTAMP '2024-02-01 00:00:00' AS timestamp
FROM customer_profiles
