WITH RECURSIVE
-- include: parsed_pages,
watermarks AS (SELECT unnest(['users', 'products', 'carts']) AS data_type, 0::BIGINT AS watermark),
-- include: loaded_records
SELECT record ->> 'category' AS category,
       sum(total_cart_value::DECIMAL(28, 6))::DOUBLE AS total_sales,
       sum(quantity)::BIGINT AS total_items_sold,
       make_timestamp(epoch_us(now())) AS last_updated
FROM loaded_lines JOIN loaded_records ON data_type = 'products' AND id = product_id
GROUP BY 1
