SELECT sub_category, sum(sales_amount) AS revenue, sum(f.profit) AS profit
FROM fact_sales f JOIN dim_product USING (product_id)
GROUP BY sub_category
HAVING sum(f.profit) < 0
