WITH matches AS (
    SELECT c.id AS cart_id, c.userid AS user_id, c.run_timestamp AS cart_time, min(u.run_timestamp) AS user_time
    FROM raw_carts AS c
    LEFT JOIN raw_users AS u
        ON u.id = c.userid
       AND u.run_timestamp BETWEEN c.run_timestamp - INTERVAL 7 DAY AND c.run_timestamp + INTERVAL 7 DAY
    WHERE c.id IS NOT NULL AND c.userid IS NOT NULL AND c.userid NOT IN (SELECT user_id FROM users_table)
    GROUP BY ALL
)
SELECT *, CASE WHEN user_time < cart_time THEN 0 ELSE date_sub('second', cart_time, user_time) END AS wait_seconds
FROM matches
