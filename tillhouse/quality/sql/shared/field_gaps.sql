-- Each landed record with its required fields, in order, and whether it lacks each.
field_gaps AS (
    SELECT 'users' AS data_type, record_no, run_timestamp, id,
           ['id', 'firstname', 'lastname', 'gender', 'age', 'address.address', 'address.city', 'address.postalcode']
               AS fields,
           [id IS NULL, firstname IS NULL, lastname IS NULL, gender IS NULL, age IS NULL,
            address.address IS NULL, address.city IS NULL, address.postalcode IS NULL] AS gaps
    FROM raw_users
    UNION ALL
    SELECT 'products', record_no, run_timestamp, id, ['id', 'title', 'category', 'brand', 'price'],
           [id IS NULL, title IS NULL, category IS NULL, brand IS NULL, price IS NULL OR isnan(price)]
    FROM raw_products
    UNION ALL
    SELECT 'carts', record_no, run_timestamp, id,
           ['id', 'userid', 'total', 'products', 'products.id', 'products.quantity', 'products.price'],
           [id IS NULL, userid IS NULL, total IS NULL, products IS NULL,
            coalesce(list_bool_or([line.id IS NULL FOR line IN products]), false),
            coalesce(list_bool_or([line.quantity IS NULL FOR line IN products]), false),
            coalesce(list_bool_or([line.price IS NULL FOR line IN products]), false)]
    FROM raw_carts
)
