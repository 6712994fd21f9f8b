SELECT record_no, run_timestamp, id, firstname, lastname, gender, age, address.address AS address_address,
       address.city AS address_city, address.postalcode AS address_postalcode, updated_at
FROM raw_users
