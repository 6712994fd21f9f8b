WITH
-- include: field_gaps
SELECT data_type, record_no, run_timestamp, id, array_to_string(list_where(fields, gaps), ',') AS missing_fields
FROM field_gaps
WHERE list_bool_or(gaps)
