WITH
-- include: parsed_pages,
-- include: last_successes
SELECT 'raw_' || data_type || CASE WHEN last_timestamp IS NULL THEN '/baseline_' ELSE '/incremental_' END
           || strftime(run_timestamp, '%Y%m%d_%H%M%S') || '.json' AS snapshot_path,
       count(*) AS pages, sum(strlen(body))::BIGINT AS bytes
FROM api_responses JOIN parsed_pages USING (response_id, data_type, run_timestamp) JOIN last_successes USING (data_type)
GROUP BY ALL
HAVING bool_and(whole)
