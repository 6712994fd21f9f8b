WITH RECURSIVE
-- include: basket_pairs,
nodes AS (
    SELECT product_a AS product_id, count(*) AS neighbours, sum(pair_carts) AS weight, count(*) OVER () AS n
    FROM basket_pairs
    GROUP BY product_a
),
scores (step, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, product_b, 0.15::DOUBLE / n + 0.85 * sum(score * pair_carts / weight)
    FROM scores JOIN nodes USING (product_id) JOIN basket_pairs ON product_a = product_id
    WHERE step < 10
    GROUP BY step, product_b, n
)
SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE step = 10
