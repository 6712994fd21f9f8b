WITH line_sets AS (SELECT *, count(*) AS copies FROM carts_table GROUP BY ALL),
carts AS (
    SELECT cart_id, sum(copies)::BIGINT AS lines, min(copies) AS least,
           sum(copies * quantity * price::DECIMAL(28, 6)) AS amount
    FROM line_sets
    GROUP BY cart_id
),
explanations AS (
    SELECT cart_id, lines, loads
    FROM (SELECT *, unnest(range(2, least + 1)) AS loads FROM carts) JOIN line_sets USING (cart_id)
    GROUP BY ALL
    HAVING bool_and(copies % loads = 0 AND abs(amount - loads * total_cart_value::DECIMAL(28, 6)) <= 0.005 * loads)
),
newest_users AS (
    FROM raw_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_no DESC) = 1
),
newest_products AS (
    FROM raw_products QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_no DESC) = 1
)
SELECT 'carts' AS data_type, cart_id AS id, lines AS rows_before, lines // max(loads) AS rows_after,
       NULL::BIGINT AS record_no
FROM explanations
GROUP BY cart_id, lines
UNION ALL
SELECT 'users', user_id, count(*), 1, NULL FROM users_table GROUP BY user_id HAVING count(user_id) > 1
UNION ALL
SELECT 'products', product_id, count(*), 1, NULL FROM products_table GROUP BY product_id HAVING count(product_id) > 1
UNION ALL
SELECT 'users', id, 0, 1, record_no
FROM newest_users SEMI JOIN carts_table ON id = carts_table.user_id ANTI JOIN users_table ON id = users_table.user_id
UNION ALL
SELECT 'products', id, 0, 1, record_no
FROM (FROM newest_products WHERE price > 50 AND NOT isnan(price))
SEMI JOIN carts_table ON id = carts_table.product_id
ANTI JOIN products_table ON id = products_table.product_id
