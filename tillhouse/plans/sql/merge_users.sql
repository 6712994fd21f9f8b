WITH
-- include: merge_counts,
accepted AS (SELECT * FROM staging_users WHERE NOT (SELECT ambiguous FROM merge_counts WHERE data_type = 'users'))
SELECT * FROM users_table ANTI JOIN accepted USING (user_id)
UNION ALL
SELECT accepted.* FROM accepted LEFT JOIN users_table USING (user_id)
