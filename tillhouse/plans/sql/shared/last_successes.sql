last_successes AS (
    SELECT e.data_type, max(l.last_run_timestamp) AS last_timestamp, count(l.status) AS total_runs,
           max(l.last_run_timestamp) - to_days(e.lookback_days) AS cutoff
    FROM (VALUES ('users', 30), ('products', 30), ('carts', 7)) AS e (data_type, lookback_days)
    LEFT JOIN run_log AS l ON l.data_type = e.data_type AND l.status = 'SUCCESS'
    GROUP BY e.data_type, e.lookback_days
)
