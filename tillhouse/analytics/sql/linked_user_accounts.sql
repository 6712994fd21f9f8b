WITH RECURSIVE people AS (
    SELECT DISTINCT user_id, age, nullif(lower(trim(COLUMNS('_name|street|city|postal_code'), ' ')), '')
    FROM users_table
),
links AS (
    SELECT a.user_id, b.user_id AS other FROM people AS a JOIN people AS b USING (first_name, last_name, age)
    UNION
    SELECT a.user_id, b.user_id FROM people AS a JOIN people AS b USING (street, city, postal_code)
),
reachable (user_id, reached) AS (
    SELECT user_id, user_id FROM people
    UNION
    SELECT links.other, reached FROM reachable JOIN links USING (user_id) WHERE reached < links.other
),
members AS (SELECT user_id, min(reached) AS group_id FROM reachable GROUP BY user_id),
spending AS (SELECT user_id, sum(quantity * price::DECIMAL(18, 6)) AS amount FROM carts_table GROUP BY user_id)
SELECT user_id, group_id, count(*) OVER accounts AS group_size,
       coalesce(sum(amount) OVER accounts, 0)::DOUBLE AS group_revenue
FROM members LEFT JOIN spending USING (user_id)
WINDOW accounts AS (PARTITION BY group_id)
