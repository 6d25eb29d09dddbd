-- DuckDB divides decimals as doubles, so quotients are rounded in whole numbers.
WITH segments AS (
    SELECT segment, (sum(sales_amount) * 100)::HUGEINT AS cents,
        100 * count(*) AS lines, 100 * count(DISTINCT order_id) AS orders
    FROM fact_sales JOIN dim_customer USING (customer_id)
    GROUP BY ALL
)
SELECT segment,
    (sign(cents) * sign(lines) * ((200 * abs(cents) + abs(lines)) // nullif(2 * abs(lines), 0)))
        ::DECIMAL(36, 0) * 0.01 AS avg_line_amount,
    (sign(cents) * sign(orders) * ((200 * abs(cents) + abs(orders)) // nullif(2 * abs(orders), 0)))
        ::DECIMAL(36, 0) * 0.01 AS avg_order_amount
FROM segments
ORDER BY avg_line_amount DESC, segment
