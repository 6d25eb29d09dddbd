-- DuckDB divides decimals as doubles, so quotients are rounded in whole numbers.
WITH periods AS (
    SELECT year, month, sum(sales_amount) AS revenue
    FROM fact_sales JOIN dim_date USING (date_id)
    GROUP BY ALL
), steps AS (
    SELECT *, (100 * lag(revenue) OVER (ORDER BY year, month))::HUGEINT AS base,
        (100 * revenue)::HUGEINT - base AS step
    FROM periods
)
SELECT year, month, revenue,
    (sign(step) * sign(base) * ((20000 * abs(step) + abs(base)) // nullif(2 * abs(base), 0)))
        ::DECIMAL(36, 0) * 0.01 AS growth_pct
FROM steps
ORDER BY year, month
