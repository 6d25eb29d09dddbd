WITH customer_orders AS (
    SELECT customer_id, order_id, min(l.order_date) AS order_date,
        count(*) AS lines, coalesce(sum(sales), 0) AS revenue
    FROM order_lines l
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND l.order_date IS NOT NULL
    GROUP BY customer_id, order_id
)
SELECT *, row_number() OVER history AS order_no,
    (order_date - lag(order_date) OVER history)::INTEGER AS days_since_previous,
    sum(revenue) OVER history AS revenue_to_date
FROM customer_orders
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
