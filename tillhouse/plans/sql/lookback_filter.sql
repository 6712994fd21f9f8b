WITH
-- include: last_successes,
-- include: landed_records
SELECT data_type, record_no, id, updated_at, cutoff
FROM landed_records JOIN last_successes USING (data_type)
WHERE cutoff IS NULL OR updated_at > cutoff
