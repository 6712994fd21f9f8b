-- Per entity: the sizes of batch and target, whether the merge is ambiguous, and the target's size if it is not.
id_counts AS (
    SELECT data_type, id, count(*) FILTER (staged) AS staged_rows, count(*) FILTER (NOT staged) AS stored_rows
    FROM (
        SELECT 'users' AS data_type, user_id AS id, true AS staged FROM staging_users
        UNION ALL SELECT 'users', user_id, false FROM users_table
        UNION ALL SELECT 'products', product_id, true FROM staging_products
        UNION ALL SELECT 'products', product_id, false FROM products_table
        UNION ALL SELECT 'carts', cart_id, true FROM staging_carts
        UNION ALL SELECT 'carts', cart_id, false FROM carts_table
    )
    GROUP BY ALL
),
merge_counts AS (
    SELECT data_type,
           coalesce(sum(staged_rows), 0)::BIGINT AS batch_rows,
           coalesce(sum(stored_rows), 0)::BIGINT AS rows_before,
           coalesce(sum(stored_rows) FILTER (staged_rows > 0), 0)::BIGINT AS rows_matched,
           count(*) FILTER (data_type <> 'carts' AND staged_rows > 1 AND stored_rows > 0) > 0 AS ambiguous,
           coalesce(sum(CASE WHEN stored_rows = 0 OR (data_type = 'carts' AND staged_rows > 0)
                             THEN staged_rows ELSE stored_rows END), 0)::BIGINT AS rows_merged
    FROM (VALUES ('users'), ('products'), ('carts')) AS e (data_type) LEFT JOIN id_counts USING (data_type)
    GROUP BY data_type
)
