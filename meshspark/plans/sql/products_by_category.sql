-- Product rows per exact category text.
SELECT category, count(*)::BIGINT AS products_count FROM products GROUP BY category
