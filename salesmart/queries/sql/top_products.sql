SELECT product_name, sum(sales_amount) AS revenue
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY ALL
ORDER BY revenue DESC, product_name
LIMIT 10
