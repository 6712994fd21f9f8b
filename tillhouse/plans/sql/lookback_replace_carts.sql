WITH
-- include: last_successes,
-- include: complete_carts,
chosen AS (
    SELECT complete_carts.*
    FROM complete_carts JOIN last_successes ON data_type = 'carts'
    WHERE cutoff IS NULL OR updated_at > cutoff
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_no DESC) = 1
),
new_lines AS (
    SELECT id AS cart_id, userid, line.id AS product_id, line.quantity, line.price, total, run_timestamp
    FROM (SELECT *, unnest(products) AS line FROM chosen)
)
SELECT * FROM carts_table ANTI JOIN new_lines USING (cart_id)
UNION ALL
SELECT * FROM new_lines
