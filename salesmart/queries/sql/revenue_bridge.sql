WITH active AS (
    SELECT segment, customer_id, year, sum(sales_amount) AS amount
    FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_customer USING (customer_id)
    GROUP BY ALL
), compared AS (
    SELECT segment, year, later.amount AS new_amount, earlier.amount AS old_amount
    FROM active later
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM active) earlier
        USING (segment, customer_id, year)
)
SELECT segment, year,
    coalesce(sum(old_amount), 0) AS prior_revenue,
    coalesce(sum(new_amount) FILTER (old_amount IS NULL), 0) AS gained,
    coalesce(sum(old_amount) FILTER (new_amount IS NULL), 0) AS lost,
    sum(greatest(new_amount - old_amount, 0)) AS expansion,
    sum(greatest(old_amount - new_amount, 0)) AS contraction,
    coalesce(sum(new_amount), 0) AS revenue
FROM compared
WHERE year IN (SELECT year FROM active) AND year - 1 IN (SELECT year FROM active)
GROUP BY segment, year
