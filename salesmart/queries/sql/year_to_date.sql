-- DuckDB divides decimals as doubles, so quotients are rounded in whole numbers.
WITH months AS (
    SELECT product_id, year, month, sum(sales_amount) AS revenue
    FROM fact_sales JOIN dim_date USING (date_id)
    GROUP BY ALL
), compared AS (
    SELECT m.*,
        sum(m.revenue) OVER (PARTITION BY m.product_id, m.year ORDER BY m.month) AS ytd_revenue,
        earlier.revenue AS prior_year_revenue,
        (100 * earlier.revenue)::HUGEINT AS base, (100 * m.revenue)::HUGEINT - base AS step
    FROM months m
    LEFT JOIN months earlier
        ON earlier.product_id = m.product_id AND earlier.year = m.year - 1
        AND earlier.month = m.month
)
SELECT * EXCLUDE (base, step),
    (sign(step) * sign(base) * ((20000 * abs(step) + abs(base)) // nullif(2 * abs(base), 0)))
        ::DECIMAL(36, 0) * 0.01 AS growth_pct
FROM compared
