-- DuckDB divides decimals as doubles, so quotients are rounded in whole numbers.
WITH months AS (
    SELECT year, month, sum(sales_amount) AS revenue
    FROM fact_sales JOIN dim_date USING (date_id)
    GROUP BY ALL
), sums AS (
    SELECT *, (100 * sum(revenue) OVER recent)::HUGEINT AS cents, 100 * count(*) OVER recent AS n
    FROM months
    WINDOW recent AS (ORDER BY year, month ROWS 2 PRECEDING)
)
SELECT year, month, revenue,
    (sign(cents) * sign(n) * ((200 * abs(cents) + abs(n)) // nullif(2 * abs(n), 0)))
        ::DECIMAL(36, 0) * 0.01 AS moving_avg
FROM sums
ORDER BY year, month
