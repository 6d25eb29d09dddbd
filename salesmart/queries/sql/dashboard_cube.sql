SELECT year, region, category, segment, sum(sales_amount) AS revenue, sum(profit) AS profit,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM fact_sales
JOIN dim_date USING (date_id) JOIN dim_region USING (region_id)
JOIN dim_product USING (product_id) JOIN dim_customer USING (customer_id)
GROUP BY CUBE (year, region, category, segment)
HAVING count(*) > 0
