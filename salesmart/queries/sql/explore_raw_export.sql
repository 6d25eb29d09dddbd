WITH columns (position, column_name) AS (
    VALUES
        (1, 'row_id'), (2, 'order_id'), (3, 'order_date'), (4, 'ship_date'), (5, 'ship_mode'),
        (6, 'customer_id'), (7, 'customer_name'), (8, 'segment'), (9, 'country'), (10, 'city'),
        (11, 'state'), (12, 'postal_code'), (13, 'region'), (14, 'product_id'),
        (15, 'category'), (16, 'sub_category'), (17, 'product_name'), (18, 'sales'),
        (19, 'quantity'), (20, 'discount'), (21, 'profit')
), cells AS (
    SELECT name, nullif(cell, '') AS cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_lines)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT position, column_name,
    CASE WHEN count(cell) = 0 THEN 'empty'
         WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
         WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
         ELSE 'text' END AS inferred_type,
    count(name) AS row_count,
    count(name) - count(cell) AS missing,
    max(length(cell))::INTEGER AS max_length
FROM columns LEFT JOIN cells ON name = column_name
GROUP BY position, column_name
