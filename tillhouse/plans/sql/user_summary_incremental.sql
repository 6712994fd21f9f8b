WITH
-- include: merged_lines,
totals AS (
    SELECT user_id, sum(total_cart_value::DECIMAL(28, 6)) AS spent, sum(quantity) AS items
    FROM merged_lines GROUP BY user_id
)
SELECT user_id, round(coalesce(spent, 0), 2)::DOUBLE AS total_spent, coalesce(items, 0)::BIGINT AS total_items,
       user_id IN (
           SELECT user_id FROM staging_carts
           UNION SELECT user_id FROM carts_table SEMI JOIN staging_carts USING (cart_id)
       ) AS touched
FROM users_table LEFT JOIN totals USING (user_id)
