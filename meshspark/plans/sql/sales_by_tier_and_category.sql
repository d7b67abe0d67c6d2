-- Sales per tier and category, each taken only where all rows of an id agree on it.
WITH c AS (SELECT customer_id, CASE WHEN min(tier) = max(tier) THEN min(tier) END AS tier FROM customer_profiles GROUP BY customer_id),
p AS (SELECT product_id, CASE WHEN min(category) = max(category) THEN min(category) END AS category FROM products GROUP BY product_id)
SELECT tier, category, sum(amount) AS total_sales, count(*)::BIGINT AS sales_count
FROM purchases LEFT JOIN c USING (customer_id) LEFT JOIN p USING (product_id)
GROUP BY tier, category
