SELECT * FROM raw_products WHERE price > 50 AND NOT isnan(price)
