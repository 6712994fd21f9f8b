WITH cohorts AS (
    SELECT user_id, date_trunc('month', min(load_timestamp))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', min(load_timestamp))) AS cohort_users
    FROM carts_table
    GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, load_timestamp::DATE)::INT AS months_since, cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_users AS retention,
       sum(quantity * price::DECIMAL(18, 6))::DOUBLE AS revenue
FROM carts_table JOIN cohorts USING (user_id)
GROUP BY cohort_month, months_since, cohort_users
