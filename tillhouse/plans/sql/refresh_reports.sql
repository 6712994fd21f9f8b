WITH report_lines AS (SELECT * FROM carts_table),
-- include: control_totals
SELECT * FROM control_totals
