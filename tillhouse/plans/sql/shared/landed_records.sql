landed_records AS (
    SELECT 'users' AS data_type, record_no, run_timestamp, id, updated_at, 1 AS rows_given FROM raw_users
    UNION ALL
    SELECT 'products', record_no, run_timestamp, id, updated_at, coalesce(price > 50 AND NOT isnan(price), false)::INT
    FROM raw_products
    UNION ALL
    SELECT 'carts', record_no, run_timestamp, id, updated_at, coalesce(len(products), 0) FROM raw_carts
)
