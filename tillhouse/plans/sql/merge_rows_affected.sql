WITH
-- include: merge_counts,
removals AS (SELECT *, if(data_type = 'carts', rows_matched, 0) AS rows_deleted FROM merge_counts)
SELECT data_type, if(ambiguous, 'FAILED', 'SUCCESS') AS status, batch_rows AS staged_rows,
       if(ambiguous, 0, rows_merged - rows_before + rows_deleted) AS rows_inserted,
       if(ambiguous, 0, rows_matched - rows_deleted) AS rows_updated,
       rows_deleted, rows_inserted + rows_updated + rows_deleted AS rows_affected
FROM removals
