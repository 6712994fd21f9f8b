SELECT user_id, first_name, coalesce(spent, 0)::DOUBLE AS total_spent, coalesce(items, 0)::BIGINT AS total_items,
       age, city, load_timestamp AS last_updated
FROM users_table
LEFT JOIN (
    SELECT user_id, sum(total_cart_value::DECIMAL(28, 6)) AS spent, sum(quantity) AS items
    FROM carts_table GROUP BY user_id
) USING (user_id)
ORDER BY total_spent DESC, user_id
