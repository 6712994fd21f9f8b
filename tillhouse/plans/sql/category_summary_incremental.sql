WITH
-- include: merged_lines,
accepted_products AS (
    SELECT * FROM staging_products
    WHERE NOT EXISTS (
        SELECT 1 FROM staging_products SEMI JOIN products_table USING (product_id) GROUP BY product_id HAVING count(*) > 1
    )
),
merged_products AS (
    SELECT product_id, category FROM products_table ANTI JOIN accepted_products USING (product_id)
    UNION ALL
    SELECT product_id, staged.category FROM products_table JOIN accepted_products AS staged USING (product_id)
    UNION ALL
    SELECT product_id, category FROM accepted_products ANTI JOIN products_table USING (product_id)
),
pairs AS (
    SELECT category, total_cart_value::DECIMAL(28, 6) AS amount, quantity, true AS is_after
    FROM merged_lines JOIN merged_products USING (product_id)
    UNION ALL
    SELECT category, total_cart_value::DECIMAL(28, 6), quantity, false
    FROM carts_table JOIN products_table USING (product_id)
)
SELECT category, round(sum(amount) FILTER (is_after), 2)::DOUBLE AS total_sales,
       (sum(quantity) FILTER (is_after))::BIGINT AS total_items_sold,
       round(coalesce(sum(amount) FILTER (NOT is_after), 0), 2)::DOUBLE AS previous_sales
FROM pairs
GROUP BY category
HAVING bool_or(is_after)
