SELECT year, month, month_name, sum(sales_amount) AS revenue
FROM fact_sales JOIN dim_date USING (date_id)
GROUP BY ALL
ORDER BY year, month
