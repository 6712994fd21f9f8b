WITH
-- include: product_lines
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY round(sum(amount), 2) DESC, product_id))::INT
    AS position,
       product_id, name, round(sum(amount), 2)::DOUBLE AS revenue, sum(quantity)::BIGINT AS items,
       count(DISTINCT user_id) AS buyers
FROM product_lines
GROUP BY category, product_id, name
QUALIFY position <= 10
