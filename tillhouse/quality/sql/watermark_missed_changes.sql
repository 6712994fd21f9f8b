WITH
-- include: stored_watermarks,
-- include: stored_content,
landed AS (
    SELECT 'users' AS data_type, id, record_no, updated_at,
           [json_array(firstname, lastname, gender, age, address.address, address.city, address.postalcode)::VARCHAR]
               AS given
    FROM raw_users
    UNION ALL
    SELECT 'products', id, record_no, updated_at,
           CASE WHEN price > 50 AND NOT isnan(price) THEN [json_array(title, category, brand, price)::VARCHAR]
               ELSE [] END
    FROM raw_products
    UNION ALL
    SELECT 'carts', id, record_no, updated_at,
           coalesce([json_array(userid, line.id, line.quantity, line.price, total)::VARCHAR FOR line IN products], [])
    FROM raw_carts
),
newest AS (
    SELECT * FROM landed JOIN watermarks USING (data_type)
    WHERE id <= watermark
    QUALIFY row_number() OVER (PARTITION BY data_type, id ORDER BY updated_at DESC NULLS LAST, record_no DESC) = 1
)
SELECT data_type, id, record_no,
       CASE WHEN kept IS NULL THEN 'missing' WHEN len(given) = 0 THEN 'obsolete' ELSE 'changed' END AS finding
FROM newest
LEFT JOIN (SELECT data_type, id, list(DISTINCT content) AS kept FROM stored_content GROUP BY ALL) USING (data_type, id)
WHERE list_sort(list_distinct(given)) <> list_sort(coalesce(kept, []))
