WITH sold AS (
    SELECT product_name, sales,
        first(product_name) OVER (PARTITION BY product_id ORDER BY row_id) AS first_name
    FROM order_lines
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND sales IS NOT NULL
), entries (product_name, debit, credit) AS (
    SELECT product_name, sales, 0 FROM sold UNION ALL SELECT first_name, 0, sales FROM sold
)
SELECT product_name, sum(debit) AS sold_revenue, sum(credit) AS credited_revenue,
    credited_revenue - sold_revenue AS difference
FROM entries
GROUP BY product_name
HAVING difference <> 0
