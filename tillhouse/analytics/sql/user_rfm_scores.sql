WITH buyers AS (
    SELECT user_id, ((SELECT max(load_timestamp)::DATE FROM carts_table) - max(load_timestamp)::DATE)::INT
        AS recency_days,
           count(DISTINCT cart_id) AS frequency, round(sum(quantity * price::DECIMAL(18, 6)), 2)::DOUBLE AS monetary
    FROM carts_table
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
