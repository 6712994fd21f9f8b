WITH report_lines AS (
    SELECT * FROM carts_table
    UNION ALL
    SELECT * FROM staging_carts WHERE cart_id > (SELECT coalesce(max(cart_id), 0) FROM carts_table)
),
-- include: control_totals
SELECT * FROM control_totals
