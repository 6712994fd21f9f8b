WITH
-- include: stored_watermarks,
-- include: landed_records
SELECT data_type, record_no, run_timestamp, id
FROM landed_records JOIN watermarks USING (data_type)
WHERE id > watermark
