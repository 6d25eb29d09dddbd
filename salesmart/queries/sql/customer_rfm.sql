WITH buyers AS (
    SELECT customer_id,
        (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS orders, coalesce(sum(sales), 0) AS revenue,
        count(*) OVER () AS n
    FROM order_lines
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INTEGER AS monetary_score
FROM buyers
