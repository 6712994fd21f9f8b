SELECT category, sum(total_cart_value::DECIMAL(28, 6))::DOUBLE AS total_sales,
       sum(quantity)::BIGINT AS total_items_sold,
       make_timestamp(epoch_us(now())) AS last_updated
FROM carts_table JOIN products_table USING (product_id)
GROUP BY category
ORDER BY total_sales DESC, category
