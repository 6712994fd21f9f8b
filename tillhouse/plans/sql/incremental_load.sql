WITH
-- include: merge_counts,
loads AS (
    SELECT data_type,
           CASE WHEN batch_rows = 0 THEN 'none' WHEN rows_before = 0 THEN 'insert' ELSE 'merge' END AS load_mode,
           CASE WHEN ambiguous THEN 'FAILED' ELSE 'SUCCESS' END AS status,
           CASE WHEN ambiguous THEN 0 ELSE batch_rows END AS records_loaded,
           CASE WHEN ambiguous THEN rows_before ELSE rows_merged END AS rows_after
    FROM merge_counts
)
SELECT * FROM loads
UNION ALL
SELECT 'total', NULL, NULL, sum(records_loaded)::BIGINT, sum(rows_after)::BIGINT FROM loads
