-- The true values of what approx_buyers_per_category estimates.
WITH
-- include: product_lines
SELECT category, coalesce(month, 'all') AS load_month, count(*) AS line_count, count(DISTINCT user_id) AS buyers
FROM (SELECT *, strftime(load_timestamp, '%Y-%m') AS month FROM product_lines)
GROUP BY category, ROLLUP (month)
