SELECT 'users' AS data_type, count(*) AS records_loaded, count(DISTINCT user_id) AS distinct_ids,
       coalesce(max(user_id), 0) AS max_id
FROM staging_users
UNION ALL SELECT 'products', count(*), count(DISTINCT product_id), coalesce(max(product_id), 0) FROM staging_products
UNION ALL SELECT 'carts', count(*), count(DISTINCT cart_id), coalesce(max(cart_id), 0) FROM staging_carts
