members AS (SELECT DISTINCT cart_id, product_id FROM carts_table),
basket_pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_carts
    FROM members AS a JOIN members AS b ON a.cart_id = b.cart_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
