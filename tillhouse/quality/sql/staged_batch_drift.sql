WITH users AS (SELECT *, false AS is_staged FROM users_table UNION ALL SELECT *, true FROM staging_users),
products AS (SELECT *, false AS is_staged FROM products_table UNION ALL SELECT *, true FROM staging_products),
carts AS (SELECT *, false AS is_staged FROM carts_table UNION ALL SELECT *, true FROM staging_carts),
watched (data_type, column_name) AS (
    SELECT 'users', unnest(['gender', 'age', 'city'])
    UNION ALL SELECT 'products', unnest(['category', 'brand', 'price'])
    UNION ALL SELECT 'carts', unnest(['quantity', 'price', 'total_cart_value'])
),
cells (data_type, column_name, is_staged, word, whole, amount) AS (
    SELECT 'users', 'gender', is_staged, gender, NULL::BIGINT, NULL::DOUBLE FROM users
    UNION ALL SELECT 'users', 'age', is_staged, NULL, age, NULL FROM users
    UNION ALL SELECT 'users', 'city', is_staged, city, NULL, NULL FROM users
    UNION ALL SELECT 'products', 'category', is_staged, category, NULL, NULL FROM products
    UNION ALL SELECT 'products', 'brand', is_staged, brand, NULL, NULL FROM products
    UNION ALL SELECT 'products', 'price', is_staged, NULL, NULL, price FROM products
    UNION ALL SELECT 'carts', 'quantity', is_staged, NULL, quantity, NULL FROM carts
    UNION ALL SELECT 'carts', 'price', is_staged, NULL, NULL, price FROM carts
    UNION ALL SELECT 'carts', 'total_cart_value', is_staged, NULL, NULL, total_cart_value FROM carts
),
marked AS (SELECT *, word IS NULL AND whole IS NULL AND amount IS NULL AS is_missing FROM cells),
null_shares AS (
    SELECT data_type, column_name, avg(is_missing::INT) FILTER (NOT is_staged) AS stored_null_share,
           avg(is_missing::INT) FILTER (is_staged) AS staged_null_share
    FROM marked
    GROUP BY ALL
),
counts AS (
    SELECT data_type, column_name, word, whole, amount, count_if(NOT is_staged) AS earlier, count_if(is_staged) AS later
    FROM marked
    WHERE NOT is_missing
    GROUP BY ALL
),
gaps AS (
    SELECT *, nullif(sum(earlier) OVER of_column, 0) AS all_earlier, nullif(sum(later) OVER of_column, 0) AS all_later,
           abs(earlier / all_earlier - later / all_later) AS gap,
           abs(sum(earlier) OVER so_far / all_earlier - sum(later) OVER so_far / all_later) AS running_gap
    FROM counts
    WINDOW of_column AS (PARTITION BY data_type, column_name),
           so_far AS (PARTITION BY data_type, column_name ORDER BY whole, amount)
),
distances AS (
    SELECT data_type, column_name, if(count(word) > 0, sum(gap) / 2, max(running_gap)) AS distance
    FROM gaps
    GROUP BY ALL
)
FROM watched LEFT JOIN null_shares USING (data_type, column_name) LEFT JOIN distances USING (data_type, column_name)
