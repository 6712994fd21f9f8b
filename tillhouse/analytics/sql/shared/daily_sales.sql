-- include: product_lines,
calendar AS (
    SELECT unnest(generate_series(min(load_timestamp)::DATE, max(load_timestamp)::DATE, INTERVAL 1 DAY))::DATE
        AS load_date
    FROM carts_table
),
daily_sales AS (
    SELECT c.category, load_date, coalesce(sum(amount), 0) AS amount, coalesce(sum(quantity), 0)::BIGINT AS items
    FROM (SELECT * FROM (SELECT DISTINCT category FROM product_lines), calendar) AS c
    LEFT JOIN product_lines AS l ON l.category IS NOT DISTINCT FROM c.category AND l.load_timestamp::DATE = load_date
    GROUP BY ALL
)
