-- Product rows stamped with their domain and the publication time.
SELECT product_id, name, category, price, 'product' AS domain, TIMESTAMP '2024-02-01 00:00:00' AS timestamp
FROM products
