WITH weighted AS (
    SELECT sales, try_cast(round(sales, 2) AS DECIMAL(12, 2)) AS amount,
        count(DISTINCT [country]) OVER (PARTITION BY region, state, city, postal_code) AS facts
    FROM order_lines
), totals AS (
    SELECT count(*) AS source_rows, coalesce(sum(facts), 0)::BIGINT AS fact_rows,
        coalesce(round(sum(sales), 2), 0) AS given, coalesce(sum(amount * facts), 0) AS kept
    FROM weighted
), compared (check_name, violations, observed) AS (
    SELECT 'row_count', abs(fact_rows - source_rows),
        'source ' || source_rows || ', stored ' || fact_rows
    FROM totals
    UNION ALL
    SELECT 'revenue', (abs(kept - given) * 200 > source_rows)::BIGINT,
        'source ' || given || ', stored ' || kept
    FROM totals
)
SELECT check_name, 'fact_sales' AS subject, violations, violations = 0 AS passed, observed
FROM compared
