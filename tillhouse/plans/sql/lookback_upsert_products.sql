WITH
-- include: last_successes,
chosen AS (
    SELECT id AS product_id, title, category, brand, price, run_timestamp
    FROM raw_products JOIN last_successes ON data_type = 'products'
    WHERE id IS NOT NULL AND (cutoff IS NULL OR updated_at > cutoff)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_no DESC) = 1
        AND price > 50 AND NOT isnan(price)
)
SELECT * FROM products_table ANTI JOIN chosen USING (product_id)
UNION ALL
SELECT chosen.* FROM chosen LEFT JOIN products_table USING (product_id)
