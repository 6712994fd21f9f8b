WITH
-- include: parsed_pages
SELECT data_type, response_id, position, id FROM parsed_records
