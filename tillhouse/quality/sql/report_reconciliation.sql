SELECT user_known, product_known, count(cart_id) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS items,
       coalesce(sum(total_cart_value::DECIMAL(28, 6)), 0)::DOUBLE AS reported_value,
       coalesce(sum(quantity * price::DECIMAL(18, 6)), 0)::DOUBLE AS line_revenue
FROM (VALUES (true, true), (true, false), (false, true), (false, false)) AS combinations (user_known, product_known)
LEFT JOIN (
    SELECT *, user_id IN (SELECT user_id FROM users_table) AS user_known,
           product_id IN (SELECT product_id FROM products_table) AS product_known
    FROM carts_table
) USING (user_known, product_known)
GROUP BY ALL
