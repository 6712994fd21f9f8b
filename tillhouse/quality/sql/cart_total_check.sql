SELECT cart_id, user_id, total_cart_value, line_count, computed::DOUBLE AS computed_total,
       round(total_cart_value::DECIMAL(28, 6) - computed, 2)::DOUBLE AS difference
FROM (
    SELECT cart_id, user_id, total_cart_value, count(*) AS line_count,
           round(sum(quantity * price::DECIMAL(18, 6)), 2) AS computed
    FROM carts_table
    GROUP BY ALL
)
WHERE difference <> 0
