WITH
-- include: parsed_pages,
whole_log AS (
    SELECT data_type, run_timestamp, status, records_processed FROM run_log
    UNION ALL
    SELECT data_type, run_timestamp, CASE WHEN bool_and(whole) THEN 'EXTRACTED' ELSE 'FAILED' END,
           CASE WHEN bool_and(whole) THEN coalesce(sum(json_array_length(list)), 0) ELSE 0 END
    FROM parsed_pages
    GROUP BY data_type, run_timestamp
)
SELECT data_type, status, count(*) AS entries, sum(records_processed)::BIGINT AS records_processed,
       max(run_timestamp) AS latest
FROM whole_log
GROUP BY ALL
