WITH entries AS (SELECT DISTINCT *, run_timestamp::DATE AS run_date FROM run_log),
calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM entries
)
SELECT data_type, run_date,
       count(*) FILTER (status = 'EXTRACTED') AS extracted,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed,
       coalesce(sum(records_processed) FILTER (status = 'EXTRACTED'), 0)::BIGINT AS records_extracted,
       4 - count(DISTINCT hour(run_timestamp) // 6) AS missed_runs
FROM (SELECT DISTINCT data_type, calendar.run_date FROM entries, calendar) LEFT JOIN entries USING (data_type, run_date)
GROUP BY ALL
