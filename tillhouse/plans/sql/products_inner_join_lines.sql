SELECT product_id, category, count(*) AS line_count, sum(total_cart_value::DECIMAL(28, 6))::DOUBLE AS amount,
       sum(quantity)::BIGINT AS items
FROM (SELECT product_id, category, row_number() OVER () AS copy FROM products_table) JOIN carts_table USING (product_id)
GROUP BY product_id, category, copy
