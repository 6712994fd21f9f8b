WITH RECURSIVE
-- include: parsed_pages,
-- include: stored_watermarks,
-- include: loaded_records
SELECT * EXCLUDE (load_timestamp) FROM (SELECT * FROM carts_table UNION ALL SELECT * FROM loaded_lines)
