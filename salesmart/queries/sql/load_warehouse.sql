WITH extract_lines AS (
    SELECT * REPLACE (
        nullif(order_id, '') AS order_id, nullif(ship_mode, '') AS ship_mode,
        nullif(customer_id, '') AS customer_id, nullif(customer_name, '') AS customer_name,
        nullif(segment, '') AS segment, nullif(country, '') AS country,
        nullif(city, '') AS city, nullif(state, '') AS state,
        nullif(postal_code, '') AS postal_code, nullif(region, '') AS region,
        nullif(product_id, '') AS product_id, nullif(category, '') AS category,
        nullif(sub_category, '') AS sub_category, nullif(product_name, '') AS product_name
    )
    FROM order_lines
), verdict AS (
    SELECT NOT EXISTS (
        FROM extract_lines
        WHERE order_id IS NULL OR order_date IS NULL OR customer_id IS NULL OR customer_name IS NULL
          OR segment IS NULL OR country IS NULL OR city IS NULL OR state IS NULL OR region IS NULL
          OR product_id IS NULL OR category IS NULL OR sub_category IS NULL OR product_name IS NULL
          OR sales IS NULL OR quantity IS NULL OR profit IS NULL
          OR quantity <= 0 OR sales < 0
          OR length(postal_code) > 10 OR length(order_id) > 20 OR length(customer_id) > 20
          OR length(product_id) > 20 OR length(ship_mode) > 30 OR length(segment) > 50
          OR length(country) > 50 OR length(state) > 50 OR length(region) > 50
          OR length(category) > 50 OR length(sub_category) > 50 OR length(customer_name) > 100
          OR length(city) > 100 OR length(product_name) > 200 OR abs(round(discount, 2)) >= 1000
          OR abs(round(sales, 2)) >= 10000000000 OR abs(round(profit, 2)) >= 10000000000
    ) AND NOT EXISTS (
        SELECT 1 FROM (SELECT DISTINCT customer_id, customer_name, segment FROM extract_lines)
        GROUP BY customer_id HAVING count(*) > 1
    ) AND NOT EXISTS (
        SELECT 1 FROM extract_lines
        GROUP BY region, state, city, postal_code HAVING count(DISTINCT country) > 1
    ) AS accepted
), loaded (table_name, row_count, revenue, profit) AS (
    SELECT 'dim_date', count(DISTINCT order_date), NULL, NULL FROM extract_lines
    UNION ALL
    SELECT 'dim_customer', count(DISTINCT customer_id), NULL, NULL FROM extract_lines
    UNION ALL
    SELECT 'dim_product', count(DISTINCT product_id), NULL, NULL FROM extract_lines
    UNION ALL
    SELECT 'dim_region', count(*), NULL, NULL
    FROM (SELECT DISTINCT region, state, city, postal_code, country FROM extract_lines)
    UNION ALL
    SELECT 'fact_sales', count(*), sum(round(sales, 2)), sum(round(profit, 2)) FROM extract_lines
)
SELECT table_name, CASE WHEN accepted THEN row_count ELSE 0 END AS row_count,
    CASE WHEN accepted THEN revenue END AS revenue, CASE WHEN accepted THEN profit END AS profit,
    accepted AS published
FROM (SELECT *, (SELECT accepted FROM verdict) AS accepted FROM loaded)
