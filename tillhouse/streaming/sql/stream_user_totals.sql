WITH
-- include: complete_carts,
winners AS (
    SELECT * FROM complete_carts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_no DESC) = 1
)
SELECT userid AS user_id, count(DISTINCT id) AS carts, sum(line.quantity)::BIGINT AS total_items,
       round(sum(total::DECIMAL(28, 6)), 2)::DOUBLE AS total_spent
FROM (SELECT *, unnest(products) AS line FROM winners)
GROUP BY userid
