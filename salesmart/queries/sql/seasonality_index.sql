-- DuckDB divides decimals as doubles, so quotients are rounded in whole numbers.
WITH months AS (
    SELECT category, year, month, sum(sales_amount) AS revenue
    FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_product USING (product_id)
    GROUP BY ALL
), seasons AS (
    SELECT category, month, count(*) AS periods, avg(revenue) AS mean,
        (100 * sum(revenue))::HUGEINT AS cents, 100 * count(*) AS n
    FROM months GROUP BY category, month
), categories AS (
    SELECT category, avg(revenue) AS usual FROM months GROUP BY category
)
SELECT category, month, periods,
    (sign(cents) * sign(n) * ((200 * abs(cents) + abs(n)) // nullif(2 * abs(n), 0)))
        ::DECIMAL(36, 0) * 0.01 AS avg_revenue,
    mean / nullif(usual, 0) AS seasonal_index
FROM seasons JOIN categories USING (category)
