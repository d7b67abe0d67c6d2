-- Product list as it is.
SELECT product_id, name, category, price FROM products
