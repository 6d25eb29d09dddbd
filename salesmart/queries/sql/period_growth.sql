-- DuckDB divides decimals as doubles, so quotients are rounded in whole numbers.
WITH years AS (
    SELECT year, sum(sales_amount) AS revenue
    FROM fact_sales JOIN dim_date USING (date_id)
    GROUP BY ALL
), ends AS (
    SELECT min(year) AS first_year, max(year) AS last_year,
        arg_min(revenue, year) AS first_revenue, arg_max(revenue, year) AS last_revenue,
        (100 * first_revenue)::HUGEINT AS base, (100 * last_revenue)::HUGEINT - base AS step
    FROM years
)
SELECT * EXCLUDE (base, step),
    (sign(step) * sign(base) * ((20000 * abs(step) + abs(base)) // nullif(2 * abs(base), 0)))
        ::DECIMAL(36, 0) * 0.01 AS growth_pct
FROM ends
