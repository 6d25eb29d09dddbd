SELECT customer_name, segment, sum(sales_amount) AS revenue, count(DISTINCT order_id) AS orders
FROM fact_sales JOIN dim_customer USING (customer_id)
GROUP BY ALL
ORDER BY revenue DESC, customer_name, segment
LIMIT 10
