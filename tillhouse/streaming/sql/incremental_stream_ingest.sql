WITH
-- include: stored_watermarks,
-- include: landed_records,
-- include: complete_carts
SELECT data_type, id, run_timestamp AS load_timestamp, rows_given::BIGINT AS row_count
FROM landed_records JOIN watermarks USING (data_type)
WHERE id > watermark AND rows_given > 0
    AND (data_type <> 'carts' OR record_no IN (SELECT record_no FROM complete_carts))
QUALIFY row_number() OVER (PARTITION BY data_type, id ORDER BY record_no) = 1
