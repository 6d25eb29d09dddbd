WITH named AS (
    SELECT *, first(product_name) OVER (PARTITION BY product_id ORDER BY change_id) AS first_name
    FROM (SELECT DISTINCT change_id, product_id, product_name FROM line_changes)
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL
)
SELECT product_id, first_name, count(DISTINCT product_name) AS name_count,
    count(*) FILTER (product_name <> first_name) AS conflicting_changes,
    min(change_id) FILTER (product_name <> first_name) AS first_conflict_id
FROM named
GROUP BY product_id, first_name
HAVING name_count > 1
