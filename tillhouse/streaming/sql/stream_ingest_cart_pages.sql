WITH
-- include: parsed_pages,
winners AS (
    SELECT response_id, position FROM parsed_records
    WHERE data_type = 'carts' AND complete
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_timestamp DESC, response_id DESC, position DESC) = 1
)
SELECT * EXCLUDE (response_id, position) FROM parsed_lines SEMI JOIN winners USING (response_id, position)
