WITH
-- include: parsed_pages,
members AS (
    SELECT data_type, run_timestamp, member.key, arg_max(member.type, member.id) AS type
    FROM page_records, json_each(record) AS member
    WHERE json_type(record) = 'OBJECT'
    GROUP BY data_type, run_timestamp, response_id, position, member.key
),
counts AS (
    SELECT data_type, run_timestamp, member.key AS field,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type,
           count(*) AS records
    FROM members AS member
    GROUP BY ALL
)
SELECT *, run_timestamp > min(run_timestamp) OVER (PARTITION BY data_type)
          AND run_timestamp = min(run_timestamp) OVER (PARTITION BY data_type, field, json_type) AS is_new
FROM counts
