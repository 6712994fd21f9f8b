SELECT CASE WHEN run_timestamp = min(run_timestamp) OVER () THEN 'raw_carts/baseline_' ELSE 'raw_carts/incremental_' END
           || strftime(run_timestamp, '%Y%m%d_%H%M%S') || '.json' AS snapshot_path,
       id AS cart_id, userid AS user_id, total, len(products) AS line_count,
       list_sum([line.quantity FOR line IN products])::BIGINT AS items
FROM raw_carts
