-- Every stored row as JSON text without its load time, so that rows of all entities compare alike.
stored_content AS (
    SELECT 'users' AS data_type, user_id AS id,
           json_array(first_name, last_name, gender, age, street, city, postal_code)::VARCHAR AS content
    FROM users_table
    UNION ALL SELECT 'products', product_id, json_array(name, category, brand, price) FROM products_table
    UNION ALL SELECT 'carts', cart_id, json_array(user_id, product_id, quantity, price, total_cart_value)
    FROM carts_table
)
