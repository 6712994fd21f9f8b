WITH
-- include: daily_sales,
series AS (
    SELECT category, items, load_date - (SELECT max(load_date) FROM calendar) AS day, dayofweek(load_date) AS weekday
    FROM daily_sales
    WHERE (SELECT count(*) FROM calendar) >= 14
),
centred AS (
    SELECT *, avg(day) OVER same_weekday AS mean_day, avg(items) OVER same_weekday AS mean_items
    FROM series
    WINDOW same_weekday AS (PARTITION BY category, weekday)
),
fitted AS (SELECT *, regr_slope(items - mean_items, day - mean_day) OVER (PARTITION BY category) AS slope FROM centred)
SELECT category, (SELECT max(load_date) FROM calendar) + (day + 14)::INT AS forecast_date,
       mean_items + slope * (day + 14 - mean_day) AS forecast_items
FROM fitted
WHERE day > -14
