WITH
-- include: merged_lines
SELECT * FROM merged_lines
