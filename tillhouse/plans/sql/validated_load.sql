WITH
-- include: merge_counts,
violations AS (
    SELECT 'users' AS data_type, (SELECT count(*) FROM staging_users) - count(*) AS bad_rows
    FROM staging_users WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM staging_products) - count(*)
    FROM staging_products WHERE COLUMNS(* EXCLUDE (name, category, brand)) IS NOT NULL
    UNION ALL
    SELECT 'carts', (SELECT count(*) FROM staging_carts) - count(*)
    FROM staging_carts WHERE COLUMNS(*) IS NOT NULL
)
SELECT data_type, batch_rows, bad_rows,
       CASE WHEN bad_rows > 0 OR ambiguous THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       CASE WHEN status = 'FAILED' THEN rows_before ELSE rows_merged END AS rows_after
FROM merge_counts JOIN violations USING (data_type)
