SELECT user_id, count(*) AS line_count, sum(total_cart_value::DECIMAL(28, 6))::DOUBLE AS amount,
       sum(quantity)::BIGINT AS items
FROM carts_table
GROUP BY user_id
