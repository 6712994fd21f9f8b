-- The records that load when the runs are taken in order, starting from the given watermarks.
numbered_runs AS (
    SELECT data_type, run_timestamp, bool_and(fits) AS fits,
           row_number() OVER (PARTITION BY data_type ORDER BY run_timestamp) AS run_no
    FROM parsed_pages
    GROUP BY data_type, run_timestamp
),
run_facts AS (
    SELECT data_type, run_timestamp, run_no,
           fits AND count(position) FILTER (data_type = 'carts' AND id IS NULL) = 0 AS readable,
           max(id) FILTER (data_type = 'carts' AND NOT complete) AS greatest_incomplete,
           max(id) FILTER (rows_given > 0) AS greatest_loadable
    FROM numbered_runs LEFT JOIN parsed_records USING (data_type, run_timestamp)
    GROUP BY data_type, run_timestamp, run_no, fits
),
progress (data_type, run_no, loads, before_run, after_run) AS (
    SELECT data_type, 0::BIGINT, false, watermark, watermark FROM watermarks
    UNION ALL
    SELECT f.data_type, f.run_no,
           f.readable AND NOT coalesce(f.greatest_incomplete > p.after_run, false) AS accepted,
           p.after_run,
           CASE WHEN accepted THEN greatest(p.after_run, f.greatest_loadable) ELSE p.after_run END
    FROM progress AS p JOIN run_facts AS f ON f.data_type = p.data_type AND f.run_no = p.run_no + 1
),
loaded_records AS (
    SELECT r.*
    FROM parsed_records AS r
    JOIN run_facts USING (data_type, run_timestamp)
    JOIN progress USING (data_type, run_no)
    WHERE loads AND id > before_run AND rows_given > 0
),
loaded_lines AS (
    SELECT l.* EXCLUDE (response_id, position)
    FROM parsed_lines AS l SEMI JOIN loaded_records USING (response_id, position)
)
