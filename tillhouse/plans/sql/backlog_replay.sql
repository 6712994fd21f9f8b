WITH RECURSIVE
-- include: stored_watermarks,
-- include: landed_records,
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY data_type ORDER BY run_timestamp) AS run_no FROM landed_records),
before_run (data_type, run_no, watermark) AS (
    SELECT data_type, 1::BIGINT, watermark FROM watermarks
    UNION ALL
    SELECT data_type, run_no + 1, coalesce(max(id) FILTER (id > watermark AND rows_given > 0), watermark)
    FROM before_run JOIN numbered USING (data_type, run_no)
    GROUP BY data_type, run_no, watermark
)
SELECT data_type, run_timestamp, watermark, count(*) AS records,
       count(*) FILTER (id IS NULL OR id <= watermark) AS skipped_records,
       coalesce(sum(rows_given) FILTER (id > watermark), 0)::BIGINT AS rows_loaded
FROM numbered JOIN before_run USING (data_type, run_no)
GROUP BY ALL
