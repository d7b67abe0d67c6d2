-- Customer rows per exact tier text.
SELECT tier, count(*)::BIGINT AS customers_count FROM customer_profiles GROUP BY tier
