WITH
-- include: merged_lines
SELECT * EXCLUDE (load_timestamp) FROM merged_lines
