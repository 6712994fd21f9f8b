WITH observations AS (
    SELECT * FROM (
        SELECT user_id, load_timestamp AS seen_at, street, city, postal_code, NULL::BIGINT AS record_no FROM users_table
        UNION ALL
        SELECT id, run_timestamp, address.address, address.city, address.postalcode, record_no
        FROM raw_users
        WHERE id IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY user_id, seen_at ORDER BY record_no DESC NULLS LAST) = 1
),
moves AS (
    SELECT * FROM observations
    WINDOW in_time AS (PARTITION BY user_id ORDER BY seen_at)
    QUALIFY row_number() OVER in_time = 1
         OR street IS DISTINCT FROM lag(street) OVER in_time
         OR city IS DISTINCT FROM lag(city) OVER in_time
         OR postal_code IS DISTINCT FROM lag(postal_code) OVER in_time
)
SELECT user_id, (row_number() OVER in_time)::INT AS version, street, city, postal_code, seen_at AS valid_from,
       lead(seen_at) OVER in_time AS valid_to, lead(seen_at) OVER in_time IS NULL AS is_current
FROM moves
WINDOW in_time AS (PARTITION BY user_id ORDER BY seen_at)
