SELECT sum(sales_amount) AS revenue, sum(profit) AS profit, count(DISTINCT order_id) AS orders
FROM fact_sales
