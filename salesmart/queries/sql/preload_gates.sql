WITH counted AS (
    SELECT 'required' AS check_name, subject, violations
    FROM (
        SELECT count(*) - count(nullif(COLUMNS(*)::VARCHAR, ''))
        FROM (
            SELECT order_id, order_date, customer_id, product_id, region, sales, quantity
            FROM branch_lines
        )
    ) UNPIVOT (violations FOR subject IN (COLUMNS(*)))
    UNION ALL
    SELECT 'business_key', 'customer_id', count(*)
    FROM (
        SELECT * FROM (SELECT DISTINCT customer_id, customer_name, segment FROM branch_lines)
        WHERE customer_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY customer_id) > 1
    )
    UNION ALL
    SELECT 'measure', 'quantity', count(*) FROM branch_lines WHERE quantity <= 0
    UNION ALL
    SELECT 'measure', 'sales', count(*) FROM branch_lines WHERE sales < 0
)
SELECT *, violations = 0 AS passed FROM counted
