WITH
-- include: last_successes
SELECT data_type, last_timestamp, total_runs, total_runs = 0 AS is_first_run FROM last_successes
