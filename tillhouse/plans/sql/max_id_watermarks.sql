SELECT 'users' AS data_type, coalesce(max(user_id), 0) AS max_id, count(*) = 0 AS is_empty FROM users_table
UNION ALL SELECT 'products', coalesce(max(product_id), 0), count(*) = 0 FROM products_table
UNION ALL SELECT 'carts', coalesce(max(cart_id), 0), count(*) = 0 FROM carts_table
