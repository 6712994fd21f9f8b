merged_lines AS (
    SELECT * FROM carts_table ANTI JOIN staging_carts USING (cart_id)
    UNION ALL
    SELECT * FROM staging_carts
)
