SELECT product_id, product_name, count(*) OVER (PARTITION BY product_id) AS name_count
FROM (SELECT DISTINCT product_id, product_name FROM order_lines)
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
QUALIFY name_count > 1
ORDER BY product_id, product_name
LIMIT 20
