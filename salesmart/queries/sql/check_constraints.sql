WITH declared AS (
    SELECT 'not_null' AS constraint_type, unnest([
        'order_id', 'order_date', 'customer_id', 'customer_name', 'segment', 'country', 'city',
        'state', 'region', 'product_id', 'category', 'sub_category', 'product_name', 'sales',
        'quantity', 'profit'
    ]) AS column_name, NULL::BIGINT AS bound
    UNION ALL
    SELECT 'max_length', * FROM (VALUES
        ('postal_code', 10), ('order_id', 20), ('customer_id', 20), ('product_id', 20),
        ('ship_mode', 30), ('segment', 50), ('country', 50), ('state', 50), ('region', 50),
        ('category', 50), ('sub_category', 50), ('customer_name', 100), ('city', 100),
        ('product_name', 200))
    UNION ALL
    SELECT 'precision', * FROM (VALUES
        ('sales', 10000000000), ('profit', 10000000000), ('discount', 1000))
), cells AS (
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM branch_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), judged AS (
    SELECT constraint_type, column_name, row_id,
        CASE constraint_type
            WHEN 'not_null' THEN cell IS NULL
            WHEN 'max_length' THEN length(cell) > bound
            ELSE abs(round(try_cast(cell AS DECIMAL(38, 4)), 2)) >= bound
        END AS broken
    FROM declared LEFT JOIN cells USING (column_name)
)
SELECT constraint_type, column_name, count(row_id) FILTER (broken) AS violations,
    min(row_id) FILTER (broken) AS first_row_id, violations = 0 AS passed
FROM judged
GROUP BY constraint_type, column_name
