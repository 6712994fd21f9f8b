WITH
-- include: parsed_pages,
-- include: last_successes,
runs AS (
    SELECT data_type, run_timestamp, bool_and(whole) AS sound, coalesce(sum(json_array_length(list)), 0) AS records
    FROM parsed_pages
    GROUP BY ALL
)
SELECT data_type, run_timestamp,
       CASE WHEN sound THEN 'EXTRACTED' ELSE 'FAILED' END AS status,
       CASE WHEN sound THEN records ELSE 0 END::BIGINT AS record_count,
       last_timestamp AS last_run_timestamp,
       last_timestamp IS NULL AS is_first_run,
       CASE WHEN sound THEN 'raw_' || data_type || CASE WHEN is_first_run THEN '/baseline_' ELSE '/incremental_' END
                            || strftime(run_timestamp, '%Y%m%d_%H%M%S') || '.json' END AS snapshot_path,
       error_message
FROM runs
JOIN last_successes USING (data_type)
JOIN (
    SELECT data_type, run_timestamp,
           count(*) FILTER (NOT whole) || ' of ' || count(*) || ' pages failed, such as '
           || min(url || ': ' || CASE WHEN http_status IS NULL THEN 'no answer'
                                      WHEN http_status >= 400 THEN 'HTTP status ' || http_status
                                      WHEN body IS NULL THEN 'no body'
                                      WHEN NOT whole THEN 'the body is not one whole JSON object' END) AS error_message
    FROM api_responses JOIN parsed_pages USING (response_id, data_type, run_timestamp)
    GROUP BY data_type, run_timestamp
) USING (data_type, run_timestamp)
