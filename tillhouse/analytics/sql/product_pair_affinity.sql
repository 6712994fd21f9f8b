WITH
-- include: basket_pairs
SELECT product_a, product_b, pair_carts, carts_a, carts_b,
       pair_carts / carts_a AS confidence_ab, pair_carts / carts_b AS confidence_ba,
       pair_carts * (SELECT count(DISTINCT cart_id) FROM members) / (carts_a * carts_b) AS lift
FROM basket_pairs
JOIN (SELECT product_id AS product_a, count(*) AS carts_a FROM members GROUP BY ALL) USING (product_a)
JOIN (SELECT product_id AS product_b, count(*) AS carts_b FROM members GROUP BY ALL) USING (product_b)
WHERE product_a < product_b AND pair_carts >= 3
