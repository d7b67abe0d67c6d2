-- Row count of customer_profiles as a double.
SELECT 'total_records' AS metric, count(*)::DOUBLE AS value FROM customer_profiles
