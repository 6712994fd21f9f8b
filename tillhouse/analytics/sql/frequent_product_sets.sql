WITH members AS (SELECT DISTINCT cart_id, product_id FROM carts_table),
baskets AS (
    SELECT count(DISTINCT cart_id) AS n, greatest(5, ceil(count(DISTINCT cart_id) / 1000)) AS needed FROM members
),
twos AS (
    SELECT cart_id, [a.product_id, b.product_id] AS products
    FROM members AS a JOIN members AS b USING (cart_id)
    WHERE b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY products) >= (SELECT needed FROM baskets)
),
threes AS (
    SELECT cart_id, list_append(products, product_id) AS grown FROM twos JOIN members USING (cart_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT needed FROM baskets)
),
fours AS (
    SELECT cart_id, list_append(grown, product_id) AS products FROM threes JOIN members USING (cart_id)
    WHERE product_id > grown[-1]
    QUALIFY count(*) OVER (PARTITION BY products) >= (SELECT needed FROM baskets)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, count(*) AS carts,
       count(*) / (SELECT n FROM baskets) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY products
