SELECT *, count(*) OVER (PARTITION BY customer_id) AS versions
FROM (SELECT DISTINCT customer_id, customer_name, segment FROM branch_lines)
WHERE customer_id IS NOT NULL
