SELECT 'users' AS data_type, user_id AS id, count(*) AS line_count, count(DISTINCT cart_id) AS carts,
       min(load_timestamp) AS first_seen, EXISTS (SELECT 1 FROM raw_users AS r WHERE r.id = user_id) AS landed
FROM carts_table ANTI JOIN users_table USING (user_id)
GROUP BY user_id
UNION ALL
SELECT 'products', product_id, count(*), count(DISTINCT cart_id),
       min(load_timestamp), EXISTS (SELECT 1 FROM raw_products AS r WHERE r.id = product_id)
FROM carts_table ANTI JOIN products_table USING (product_id)
GROUP BY product_id
