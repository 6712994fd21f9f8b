WITH
-- include: daily_sales
SELECT category, load_date, round(amount, 2)::DOUBLE AS revenue, items,
       round(sum(amount) OVER (by_date ROWS 6 PRECEDING), 2)::DOUBLE AS revenue_7d,
       round(sum(amount) OVER by_date, 2)::DOUBLE AS revenue_to_date
FROM daily_sales
WINDOW by_date AS (PARTITION BY category ORDER BY load_date)
