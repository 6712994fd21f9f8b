-- The lines of stored products, each once, with the product's attributes and the line's exact revenue.
product_lines AS (
    SELECT *, quantity * price::DECIMAL(18, 6) AS amount
    FROM carts_table JOIN (SELECT DISTINCT product_id, name, category, brand FROM products_table) USING (product_id)
)
