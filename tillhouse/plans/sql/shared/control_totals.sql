-- The control totals of the three reports over the given report_lines.
control_totals AS (
    SELECT 'user_summary' AS report, (SELECT count(*) FROM users_table) AS row_count,
           coalesce(sum(total_cart_value::DECIMAL(28, 6)), 0)::DOUBLE AS total_value,
           coalesce(sum(quantity), 0)::BIGINT AS total_items
    FROM report_lines JOIN users_table USING (user_id)
    UNION ALL
    SELECT 'category_summary', count(DISTINCT [category]),
           coalesce(sum(total_cart_value::DECIMAL(28, 6)), 0)::DOUBLE, coalesce(sum(quantity), 0)::BIGINT
    FROM report_lines JOIN products_table USING (product_id)
    UNION ALL
    SELECT 'cart_details', count(*),
           coalesce(sum(total_cart_value::DECIMAL(28, 6)), 0)::DOUBLE, coalesce(sum(quantity), 0)::BIGINT
    FROM report_lines
)
