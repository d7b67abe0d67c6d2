-- Customer profiles as they are.
SELECT customer_id, name, email, tier FROM customer_profiles
