SELECT id AS product_id, title AS name, category, brand, price, run_timestamp AS load_timestamp
FROM raw_products
WHERE id > (SELECT coalesce(max(product_id), 0) FROM products_table) AND price > 50 AND NOT isnan(price)
