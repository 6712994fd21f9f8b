WITH
-- include: merge_counts,
accepted AS (SELECT * FROM staging_products WHERE NOT (SELECT ambiguous FROM merge_counts WHERE data_type = 'products'))
SELECT * FROM products_table ANTI JOIN accepted USING (product_id)
UNION ALL
SELECT accepted.* FROM accepted LEFT JOIN products_table USING (product_id)
