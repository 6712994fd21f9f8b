-- The values whose quantiles approx_cart_value_quantiles estimates.
WITH carts AS (
    SELECT DISTINCT cart_id, total_cart_value, load_timestamp, strftime(load_timestamp, '%Y-%m') AS month
    FROM carts_table
)
SELECT coalesce(month, 'all') AS load_month, list(total_cart_value ORDER BY total_cart_value) AS cart_values
FROM carts
GROUP BY ROLLUP (month)
