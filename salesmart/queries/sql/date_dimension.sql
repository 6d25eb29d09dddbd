SELECT row_number() OVER (ORDER BY min(row_id)) AS date_id, order_date AS full_date,
    year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter,
    month(order_date)::INTEGER AS month, monthname(order_date) AS month_name,
    day(order_date)::INTEGER AS day, dayname(order_date) AS day_of_week,
    isodow(order_date) IN (6, 7) AS is_weekend
FROM order_lines
WHERE order_date IS NOT NULL
GROUP BY order_date
