WITH winners AS (
    SELECT * FROM raw_carts
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1
)
SELECT time_bucket(INTERVAL 6 HOUR, updated_at) AS window_start, category, count(DISTINCT id) AS carts,
       sum(line.quantity)::BIGINT AS items, round(sum(line.quantity * line.price::DECIMAL(18, 6)), 2)::DOUBLE AS revenue
FROM (SELECT *, unnest(products) AS line FROM winners)
JOIN (SELECT DISTINCT product_id, category FROM products_table) ON product_id = line.id
WHERE line.quantity IS NOT NULL AND line.price IS NOT NULL
GROUP BY ALL
