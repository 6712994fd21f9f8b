WITH
-- include: parsed_pages
SELECT response_id, data_type, CASE WHEN whole THEN coalesce(json_array_length(list), 0) END::BIGINT AS record_count
FROM parsed_pages JOIN api_responses USING (response_id, data_type)
WHERE http_status < 400 AND body IS NOT NULL
