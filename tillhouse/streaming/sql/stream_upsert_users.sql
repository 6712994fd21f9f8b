WITH winners AS (
    SELECT id AS user_id, firstname, lastname, gender, age, address.address, address.city, address.postalcode,
           run_timestamp
    FROM raw_users
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_no DESC) = 1
)
SELECT DISTINCT * FROM users_table ANTI JOIN winners USING (user_id)
UNION ALL
SELECT * FROM winners
