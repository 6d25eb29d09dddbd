WITH days AS (
    SELECT DISTINCT region, order_date FROM order_lines
)
SELECT d.region, d.order_date, coalesce(sum(l.sales), 0) AS revenue_30d,
    count(DISTINCT l.customer_id) AS customers_30d
FROM days d
JOIN order_lines l ON l.region = d.region
    AND l.order_date BETWEEN d.order_date - 29 AND d.order_date
GROUP BY d.region, d.order_date
