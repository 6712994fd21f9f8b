WITH
-- include: landed_records,
versions AS (
    SELECT data_type, greatest(date_sub('day', updated_at, min(run_timestamp)), 0)::INT AS delay_days
    FROM landed_records
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY data_type, id, updated_at
)
SELECT data_type, delay_days, count(*) AS versions,
       delay_days < CASE data_type WHEN 'carts' THEN 7 ELSE 30 END AS within_lookback
FROM versions
GROUP BY ALL
