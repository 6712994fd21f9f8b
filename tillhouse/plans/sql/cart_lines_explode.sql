SELECT id AS cart_id, userid AS user_id, line.id AS product_id, line.quantity AS quantity, line.price AS price,
       total AS total_cart_value, run_timestamp AS load_timestamp
FROM (SELECT *, unnest(products) AS line FROM raw_carts)
WHERE id > (SELECT coalesce(max(cart_id), 0) FROM carts_table)
