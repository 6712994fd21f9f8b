SELECT user_id, first_name, age, city, coalesce(carts, 0) AS carts, coalesce(items, 0)::BIGINT AS total_items,
       coalesce(amount, 0)::DOUBLE AS line_revenue, coalesce(stated, 0)::DOUBLE AS cart_revenue
FROM (SELECT DISTINCT * FROM users_table)
LEFT JOIN (
    SELECT user_id, count(DISTINCT cart_id) AS carts, sum(quantity) AS items,
           sum(quantity * price::DECIMAL(18, 6)) AS amount
    FROM carts_table
    GROUP BY user_id
) USING (user_id)
LEFT JOIN (
    SELECT user_id, sum(total_cart_value::DECIMAL(28, 6)) AS stated
    FROM (SELECT DISTINCT user_id, cart_id, total_cart_value FROM carts_table)
    GROUP BY user_id
) USING (user_id)
