WITH different_rows AS (
    SELECT 'users' AS data_type, user_id AS id, copies FROM (SELECT *, count(*) AS copies FROM users_table GROUP BY ALL)
    UNION ALL SELECT 'products', product_id, copies FROM (SELECT *, count(*) AS copies FROM products_table GROUP BY ALL)
    UNION ALL SELECT 'carts', cart_id, copies FROM (SELECT *, count(*) AS copies FROM carts_table GROUP BY ALL)
)
SELECT data_type, id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       bool_and(copies > 1) AS wholly_repeated
FROM different_rows
GROUP BY ALL
HAVING max(copies) > 1
