WITH
-- include: stored_content,
staged_content AS (
    SELECT 'users' AS data_type, user_id AS id,
           json_array(first_name, last_name, gender, age, street, city, postal_code)::VARCHAR AS content
    FROM staging_users
    UNION ALL SELECT 'products', product_id, json_array(name, category, brand, price) FROM staging_products
    UNION ALL SELECT 'carts', cart_id, json_array(user_id, product_id, quantity, price, total_cart_value)
    FROM staging_carts
),
staged AS (SELECT data_type, id, list(content ORDER BY content) AS staged FROM staged_content GROUP BY ALL),
kept AS (SELECT data_type, id, list(content ORDER BY content) AS kept FROM stored_content GROUP BY ALL)
SELECT data_type, id, len(s.staged) AS staged_rows, coalesce(len(k.kept), 0) AS stored_rows,
       CASE WHEN stored_rows = 0 THEN 'insert'
            WHEN data_type <> 'carts' AND staged_rows > 1 THEN 'conflict'
            WHEN s.staged = k.kept OR (data_type <> 'carts' AND s.staged[1] = k.kept[1]) THEN 'unchanged'
            ELSE 'update' END AS action
FROM staged AS s LEFT JOIN kept AS k USING (data_type, id)
