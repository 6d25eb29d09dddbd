WITH weighted AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, coalesce(sales, 0) AS sales,
        greatest(1, count(DISTINCT country) OVER (PARTITION BY region, state, city, postal_code))
            AS facts
    FROM branch_lines
)
SELECT month_start, count(*) AS source_rows, sum(facts)::BIGINT AS fact_rows,
    round(sum(sales), 2) AS source_revenue,
    sum(round(sales::DECIMAL(38, 4), 2) * facts) AS stored_revenue,
    stored_revenue - source_revenue AS gap,
    source_rows = fact_rows AND abs(gap) * 200 <= source_rows AS passed
FROM weighted
GROUP BY month_start
