WITH per_run AS (
    SELECT id, run_timestamp, brand, category, title, CASE WHEN NOT isnan(price) THEN price END AS price
    FROM raw_products
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, run_timestamp ORDER BY record_no DESC) = 1
)
SELECT this.id AS product_id, this.run_timestamp,
       CASE WHEN earlier.id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       CASE WHEN earlier.id IS NOT NULL THEN concat_ws(',',
           CASE WHEN this.brand IS DISTINCT FROM earlier.brand THEN 'brand' END,
           CASE WHEN this.category IS DISTINCT FROM earlier.category THEN 'category' END,
           CASE WHEN this.price IS DISTINCT FROM earlier.price THEN 'price' END,
           CASE WHEN this.title IS DISTINCT FROM earlier.title THEN 'title' END) END AS changed_fields,
       earlier.price AS old_price, this.price AS new_price
FROM per_run AS this
ASOF LEFT JOIN per_run AS earlier ON this.id = earlier.id AND this.run_timestamp > earlier.run_timestamp
WHERE changed_fields IS DISTINCT FROM ''
