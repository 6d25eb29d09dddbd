SELECT region, category, sum(sales_amount) AS revenue, sum(profit) AS profit
FROM fact_sales JOIN dim_region USING (region_id) JOIN dim_product USING (product_id)
GROUP BY ALL
ORDER BY revenue DESC, region, category
