WITH
-- include: parsed_pages,
-- include: stored_watermarks,
landed_runs AS (SELECT data_type, run_timestamp FROM parsed_pages GROUP BY ALL HAVING bool_and(whole))
SELECT data_type, id, date_trunc('second', run_timestamp) AS load_timestamp, rows_given::BIGINT AS row_count
FROM parsed_records JOIN landed_runs USING (data_type, run_timestamp) JOIN watermarks USING (data_type)
JOIN (SELECT response_id, md5(translate(body, chr(10) || chr(13), '  ')) AS page FROM api_responses) USING (response_id)
WHERE id > watermark AND rows_given > 0 AND (data_type <> 'carts' OR complete)
QUALIFY row_number() OVER (PARTITION BY data_type, id ORDER BY run_timestamp, page, position) = 1
