SELECT id AS user_id, firstname AS first_name, lastname AS last_name, gender, age,
       address.address AS street, address.city AS city, address.postalcode AS postal_code,
       run_timestamp AS load_timestamp
FROM raw_users
WHERE id > (SELECT coalesce(max(user_id), 0) FROM users_table)
