WITH spending AS (
    SELECT user_id, round(coalesce(sum(total_cart_value::DECIMAL(28, 6)), 0), 2) AS spent
    FROM (SELECT DISTINCT user_id FROM users_table) LEFT JOIN carts_table USING (user_id)
    GROUP BY user_id
)
SELECT user_id, spent::DOUBLE AS total_spent, row_number() OVER ranking AS position,
       (sum(spent) OVER ranking)::DOUBLE / nullif(sum(spent) OVER (), 0)::DOUBLE AS running_share
FROM spending
WINDOW ranking AS (ORDER BY spent DESC, user_id)
