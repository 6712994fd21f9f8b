WITH layouts AS (
    SELECT 'users' AS entity, column_name, column_type FROM (DESCRIBE users_table)
    UNION ALL SELECT 'products', column_name, column_type FROM (DESCRIBE products_table)
    UNION ALL SELECT 'carts', column_name, column_type FROM (DESCRIBE carts_table)
    UNION ALL SELECT 'log', column_name, column_type FROM (DESCRIBE run_log)
),
warehouse (table_name, entity, row_count) AS (
    SELECT 'users_table', 'users', count(*) FROM users_table
    UNION ALL SELECT 'products_table', 'products', count(*) FROM products_table
    UNION ALL SELECT 'carts_table', 'carts', count(*) FROM carts_table
    UNION ALL VALUES ('staging_users', 'users', 0), ('staging_products', 'products', 0),
                     ('staging_carts', 'carts', 0), ('run_log', 'log', 0)
)
SELECT table_name, column_name, replace(lower(column_type), 'varchar', 'string') AS column_type,
       column_name <> 'error_message' AS required, row_count
FROM warehouse JOIN layouts USING (entity)
