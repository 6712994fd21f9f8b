watermarks AS (
    SELECT 'users' AS data_type, coalesce(max(user_id), 0) AS watermark FROM users_table
    UNION ALL SELECT 'products', coalesce(max(product_id), 0) FROM products_table
    UNION ALL SELECT 'carts', coalesce(max(cart_id), 0) FROM carts_table
)
