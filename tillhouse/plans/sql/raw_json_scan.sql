WITH
-- include: parsed_pages
SELECT response_id, position, id,
       record ->> 'firstName' AS first_name, record ->> 'lastName' AS last_name, record ->> 'gender' AS gender,
       TRY_CAST(record ->> 'age' AS BIGINT) AS age,
       record ->> '$.address.address' AS street, record ->> '$.address.city' AS city,
       record ->> '$.address.postalCode' AS postal_code
FROM parsed_records
WHERE data_type = 'users'
