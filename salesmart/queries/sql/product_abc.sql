WITH ranked AS (
    SELECT *, row_number() OVER best_first AS position,
        sum(revenue) OVER best_first AS cumulative_revenue, sum(revenue) OVER () AS everything
    FROM (SELECT product_id, sum(sales_amount) AS revenue FROM fact_sales GROUP BY product_id)
    WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (everything),
    CASE WHEN cumulative_revenue - revenue < 0.8 * everything THEN 'A'
         WHEN cumulative_revenue - revenue < 0.95 * everything THEN 'B'
         ELSE 'C' END AS abc_class
FROM ranked
