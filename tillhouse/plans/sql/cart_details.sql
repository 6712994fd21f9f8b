SELECT * EXCLUDE (load_timestamp) FROM carts_table ORDER BY cart_id, product_id
