WITH RECURSIVE
-- include: parsed_pages,
-- include: stored_watermarks,
-- include: loaded_records,
final_users AS (
    SELECT user_id, first_name, age, city, load_timestamp FROM users_table
    UNION ALL
    SELECT id, record ->> 'firstName', TRY_CAST(record ->> 'age' AS BIGINT), record ->> '$.address.city', run_timestamp
    FROM loaded_records
    WHERE data_type = 'users'
),
totals AS (
    SELECT user_id, sum(total_cart_value::DECIMAL(28, 6)) AS spent, sum(quantity) AS items
    FROM (SELECT * FROM carts_table UNION ALL SELECT * FROM loaded_lines)
    GROUP BY user_id
)
SELECT user_id, first_name, coalesce(spent, 0)::DOUBLE AS total_spent, coalesce(items, 0)::BIGINT AS total_items,
       age, city, load_timestamp AS last_updated
FROM final_users LEFT JOIN totals USING (user_id)
