WITH
-- include: field_gaps,
counts AS (
    SELECT data_type, run_timestamp, field, count(*) AS records, count(*) FILTER (gap) AS bad_records
    FROM (SELECT data_type, run_timestamp, unnest(fields) AS field, unnest(gaps) AS gap FROM field_gaps)
    GROUP BY ALL
)
SELECT *, max(bad_records) OVER (PARTITION BY data_type, run_timestamp) = 0 AS batch_ok FROM counts
