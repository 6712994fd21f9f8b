WITH
-- include: stored_watermarks,
-- include: landed_records,
-- include: merge_counts
SELECT data_type,
       coalesce(nullif(sum(rows_given) FILTER (id > watermark), 0), batch_rows)::BIGINT AS staged_rows
FROM watermarks JOIN merge_counts USING (data_type) LEFT JOIN landed_records USING (data_type)
GROUP BY data_type, batch_rows
