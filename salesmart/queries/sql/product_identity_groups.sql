WITH RECURSIVE names AS (
    SELECT DISTINCT product_id, product_name FROM order_lines WHERE product_id IS NOT NULL
), reachable (product_id, other_id) AS (
    SELECT product_id, product_id FROM names
    UNION
    SELECT r.product_id, namesake.product_id
    FROM reachable r
    JOIN names known ON known.product_id = r.other_id
    JOIN names namesake ON namesake.product_name = known.product_name
)
SELECT r.product_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size,
    count(DISTINCT product_name) AS group_names
FROM reachable r JOIN names ON names.product_id = r.other_id
GROUP BY r.product_id
