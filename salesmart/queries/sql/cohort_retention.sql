WITH purchases AS (
    SELECT segment, customer_id, full_date, sales_amount,
        date_trunc('month', min(full_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_customer USING (customer_id)
), months AS (
    SELECT segment, cohort_month,
        date_diff('month', cohort_month, full_date)::INTEGER AS months_since,
        count(DISTINCT customer_id) AS active, sum(sales_amount) AS revenue
    FROM purchases GROUP BY ALL
), cohorts AS (
    SELECT segment, cohort_month, active AS size FROM months WHERE months_since = 0
)
SELECT segment, cohort_month, months_since, active AS active_customers, size AS cohort_size,
    ((20000 * active + size) // nullif(2 * size, 0))::DECIMAL(36, 0) * 0.01 AS retention_pct,
    revenue
FROM months JOIN cohorts USING (segment, cohort_month)
