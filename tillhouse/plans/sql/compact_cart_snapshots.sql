SELECT id AS cart_id, record_no, userid AS user_id, total, updated_at, len(products) AS line_count,
       min(run_timestamp) OVER cart AS first_seen, max(run_timestamp) OVER cart AS last_seen,
       count(DISTINCT run_timestamp) OVER cart AS runs
FROM raw_carts
WHERE id IS NOT NULL
WINDOW cart AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_no DESC) = 1
