WITH names AS (
    SELECT category, product_name, sum(sales_amount) AS revenue
    FROM fact_sales JOIN dim_product USING (product_id)
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY category ORDER BY revenue DESC))::INTEGER AS category_rank
FROM names
QUALIFY category_rank <= 3
ORDER BY category, category_rank, product_name
