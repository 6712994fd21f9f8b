WITH
-- include: field_gaps
SELECT data_type, time_bucket(INTERVAL 6 HOUR, run_timestamp) AS window_start, count(DISTINCT record_no) AS records,
       count(DISTINCT record_no) FILTER (list_bool_or(gaps)) AS incomplete_records
FROM field_gaps
GROUP BY ALL
