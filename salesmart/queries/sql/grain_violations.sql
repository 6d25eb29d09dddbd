SELECT order_id, product_id, count(*) AS lines, count(DISTINCT row_id) AS distinct_lines,
    min(row_id) AS first_row_id,
    sum(coalesce(sales, 0)) - first(coalesce(sales, 0) ORDER BY row_id) AS surplus_revenue
FROM order_lines
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id
HAVING count(*) > 1
