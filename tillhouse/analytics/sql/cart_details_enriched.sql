SELECT cart_id, user_id, product_id, quantity, l.price, quantity * l.price AS line_revenue,
       date_trunc('month', l.load_timestamp)::DATE AS load_month, gender, age, city, category, brand,
       p.price AS list_price
FROM carts_table AS l
LEFT JOIN (SELECT DISTINCT * FROM users_table) USING (user_id)
LEFT JOIN (SELECT DISTINCT * FROM products_table) AS p USING (product_id)
