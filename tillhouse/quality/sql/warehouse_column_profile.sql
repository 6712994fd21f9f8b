WITH layouts AS (
    SELECT 'users_table' AS table_name, column_name, column_type FROM (DESCRIBE users_table)
    UNION ALL SELECT 'products_table', column_name, column_type FROM (DESCRIBE products_table)
    UNION ALL SELECT 'carts_table', column_name, column_type FROM (DESCRIBE carts_table)
),
cells AS (
    SELECT 'users_table' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM users_table) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products_table', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products_table) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'carts_table', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM carts_table) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
measured AS (
    SELECT table_name, column_name, cells.table_name IS NOT NULL AS is_row, cell,
           CASE column_type WHEN 'VARCHAR' THEN length(cell)
                            WHEN 'TIMESTAMP' THEN floor(epoch(TRY_CAST(cell AS TIMESTAMP)))
                            ELSE TRY_CAST(cell AS DOUBLE) END AS measure
    FROM layouts LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND cell IS NULL) AS null_count, count(DISTINCT cell) AS distinct_count,
       min(measure) AS min_value, max(measure) AS max_value
FROM measured
GROUP BY ALL
