SELECT column_name, max_length::INTEGER AS max_length
FROM (
    SELECT max(length(COLUMNS(
        * EXCLUDE (row_id, order_date, ship_date, sales, quantity, discount, profit))))
    FROM branch_lines
)
UNPIVOT INCLUDE NULLS (max_length FOR column_name IN (COLUMNS(*)))
