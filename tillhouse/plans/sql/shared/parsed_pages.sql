-- Every response as a page, the records of its array, and whether it fits the envelope schema.
answers AS (
    SELECT response_id, data_type, run_timestamp,
           CASE WHEN http_status < 400 AND json_valid(body) THEN body::JSON END AS document
    FROM api_responses
),
page_lists AS (
    SELECT response_id, data_type, run_timestamp,
           coalesce(json_type(document) = 'OBJECT', false) AS whole,
           json_extract(document, '$.' || data_type) AS list
    FROM answers
),
page_records AS (
    SELECT response_id, data_type, run_timestamp,
           unnest(json_extract(list, '$[*]')) AS record,
           generate_subscripts(json_extract(list, '$[*]'), 1)::INT AS position
    FROM page_lists
    WHERE whole AND json_type(list) = 'ARRAY'
),
page_elements AS (
    SELECT response_id, position, unnest(json_extract(record, '$.products[*]')) AS element
    FROM page_records
    WHERE data_type = 'carts'
),
declared_fields (data_type, path, kinds) AS (
    VALUES ('users', '$', ['OBJECT']), ('users', '$.id', ['BIGINT', 'UBIGINT']),
           ('users', '$.firstName', ['VARCHAR']), ('users', '$.lastName', ['VARCHAR']),
           ('users', '$.gender', ['VARCHAR']), ('users', '$.age', ['BIGINT', 'UBIGINT']),
           ('users', '$.address', ['OBJECT']), ('users', '$.address.address', ['VARCHAR']),
           ('users', '$.address.city', ['VARCHAR']), ('users', '$.address.postalCode', ['VARCHAR']),
           ('products', '$', ['OBJECT']), ('products', '$.id', ['BIGINT', 'UBIGINT']),
           ('products', '$.title', ['VARCHAR']), ('products', '$.category', ['VARCHAR']),
           ('products', '$.brand', ['VARCHAR']), ('products', '$.price', ['BIGINT', 'UBIGINT', 'DOUBLE']),
           ('carts', '$', ['OBJECT']), ('carts', '$.id', ['BIGINT', 'UBIGINT']),
           ('carts', '$.userId', ['BIGINT', 'UBIGINT']), ('carts', '$.total', ['BIGINT', 'UBIGINT', 'DOUBLE']),
           ('carts', '$.products', ['ARRAY']),
           ('elements', '$', ['OBJECT']), ('elements', '$.id', ['BIGINT', 'UBIGINT']),
           ('elements', '$.quantity', ['BIGINT', 'UBIGINT']), ('elements', '$.price', ['BIGINT', 'UBIGINT', 'DOUBLE'])
),
field_kinds AS (
    SELECT response_id, position, coalesce(json_type(record, path), 'NULL') AS kind, kinds
    FROM page_records JOIN declared_fields USING (data_type)
    UNION ALL
    SELECT response_id, position, coalesce(json_type(element, path), 'NULL'), kinds
    FROM page_elements JOIN declared_fields ON data_type = 'elements'
),
parsed_pages AS (
    SELECT *,
           whole AND coalesce(json_type(list), 'NULL') IN ('ARRAY', 'NULL') AND response_id NOT IN (
               SELECT response_id FROM field_kinds WHERE kind <> 'NULL' AND NOT list_contains(kinds, kind)
           ) AS fits
    FROM page_lists
),
parsed_records AS (
    SELECT r.*, TRY_CAST(record ->> 'id' AS BIGINT) AS id, complete,
           CASE data_type
               WHEN 'users' THEN 1
               WHEN 'products' THEN coalesce(TRY_CAST(record ->> 'price' AS DOUBLE) > 50, false)::INT
               ELSE coalesce(json_array_length(record, '$.products'), 0)::INT
           END AS rows_given
    FROM page_records AS r
    JOIN (SELECT response_id, position, bool_and(kind <> 'NULL') AS complete FROM field_kinds GROUP BY ALL)
        USING (response_id, position)
    WHERE response_id IN (SELECT response_id FROM parsed_pages WHERE fits)
),
parsed_lines AS (
    SELECT response_id, position, id AS cart_id,
           TRY_CAST(record ->> 'userId' AS BIGINT) AS user_id,
           TRY_CAST(element ->> 'id' AS BIGINT) AS product_id,
           TRY_CAST(element ->> 'quantity' AS BIGINT) AS quantity,
           TRY_CAST(element ->> 'price' AS DOUBLE) AS price,
           TRY_CAST(record ->> 'total' AS DOUBLE) AS total_cart_value,
           run_timestamp AS load_timestamp
    FROM parsed_records JOIN page_elements USING (response_id, position)
)
