WITH
-- include: last_successes,
chosen AS (
    SELECT id AS user_id, firstname, lastname, gender, age, address.address, address.city, address.postalcode,
           run_timestamp
    FROM raw_users JOIN last_successes ON data_type = 'users'
    WHERE id IS NOT NULL AND (cutoff IS NULL OR updated_at > cutoff)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_no DESC) = 1
)
SELECT * FROM users_table ANTI JOIN chosen USING (user_id)
UNION ALL
SELECT chosen.* FROM chosen LEFT JOIN users_table USING (user_id)
