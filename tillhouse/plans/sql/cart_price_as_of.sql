WITH current_carts AS (
    SELECT * FROM raw_carts
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_no DESC) = 1
),
lines AS (
    SELECT id AS cart_id, updated_at, generate_subscripts(products, 1)::INT AS line_no, unnest(products) AS line
    FROM current_carts
)
SELECT cart_id, line_no, line.id AS product_id, line.price AS price, p.price AS catalog_price,
       line.price <> p.price AS price_differs
FROM lines
LEFT JOIN (SELECT * FROM raw_products WHERE NOT isnan(price)) AS p
    ON p.id = line.id AND p.updated_at <= lines.updated_at
QUALIFY row_number() OVER (PARTITION BY cart_id, line_no ORDER BY p.updated_at DESC, p.record_no DESC) = 1
