WITH
-- include: parsed_pages,
-- include: stored_watermarks,
runs AS (
    SELECT data_type, run_timestamp, bool_and(whole) AS whole, bool_and(fits) AS fits FROM parsed_pages GROUP BY ALL
),
batches AS (
    SELECT data_type, run_timestamp, watermark,
           CASE WHEN NOT whole THEN 'SKIPPED'
                WHEN NOT fits THEN 'FAILED'
                WHEN count(position) FILTER (
                    data_type = 'carts' AND (id IS NULL OR (id > watermark AND NOT complete))
                ) > 0 THEN 'FAILED'
                ELSE 'TRANSFORMED' END AS status,
           coalesce(sum(rows_given) FILTER (id > watermark), 0)::BIGINT AS new_rows,
           max(id) FILTER (id > watermark AND rows_given > 0) AS greatest_id
    FROM runs JOIN watermarks USING (data_type) LEFT JOIN parsed_records USING (data_type, run_timestamp)
    GROUP BY data_type, run_timestamp, watermark, whole, fits
)
SELECT data_type, run_timestamp, watermark, status,
       CASE WHEN status = 'TRANSFORMED' THEN new_rows END AS rows_out,
       CASE WHEN status = 'TRANSFORMED' THEN greatest_id END AS max_id
FROM batches
