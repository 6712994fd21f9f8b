WITH people AS (
    SELECT DISTINCT user_id,
           coalesce(nullif(lower(trim(city, ' ')), ''), 'unknown') AS city,
           coalesce(nullif(lower(trim(gender, ' ')), ''), 'unknown') AS gender,
           CASE WHEN age BETWEEN 0 AND 119 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9)
               ELSE 'unknown' END AS age_band
    FROM users_table
)
SELECT city, gender, age_band, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (cart_id IS NOT NULL) AS buyers,
       coalesce(sum(quantity * price::DECIMAL(18, 6)), 0)::DOUBLE AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS items
FROM people LEFT JOIN carts_table USING (user_id)
GROUP BY CUBE (city, gender, age_band)
HAVING count(*) > 0
