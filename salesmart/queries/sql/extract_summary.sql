SELECT count(*) AS lines, count(DISTINCT order_id) AS orders,
    ((200 * lines + orders) // nullif(2 * orders, 0))::DECIMAL(36, 0) * 0.01 AS lines_per_order,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    round(sum(sales), 2) AS control_total
FROM order_lines
