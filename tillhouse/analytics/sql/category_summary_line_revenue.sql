WITH
-- include: product_lines
SELECT category, round(sum(amount), 2)::DOUBLE AS total_sales, sum(quantity)::BIGINT AS total_items_sold,
       count(DISTINCT cart_id) AS carts, rank() OVER (ORDER BY round(sum(amount), 2) DESC) AS sales_rank
FROM product_lines
GROUP BY category
