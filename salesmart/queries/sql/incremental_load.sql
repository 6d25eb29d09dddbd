WITH new_lines AS (
    FROM order_lines ANTI JOIN fact_sales USING (order_id)
    WHERE (
        order_id IS NULL OR order_date IS NULL OR customer_id IS NULL OR customer_name IS NULL
        OR segment IS NULL OR country IS NULL OR city IS NULL OR state IS NULL OR region IS NULL
        OR product_id IS NULL OR category IS NULL OR sub_category IS NULL OR product_name IS NULL
        OR sales IS NULL OR quantity IS NULL OR profit IS NULL
        OR length(postal_code) > 10 OR length(order_id) > 20 OR length(customer_id) > 20
        OR length(product_id) > 20 OR length(ship_mode) > 30 OR length(segment) > 50
        OR length(country) > 50 OR length(state) > 50 OR length(region) > 50
        OR length(category) > 50 OR length(sub_category) > 50 OR length(customer_name) > 100
        OR length(city) > 100 OR length(product_name) > 200 OR abs(round(discount, 2)) >= 1000
        OR abs(round(sales, 2)) >= 10000000000 OR abs(round(profit, 2)) >= 10000000000
    ) IS NOT TRUE
), dates AS (
    SELECT order_date, coalesce(min(date_id),
        (SELECT coalesce(max(date_id), 0) FROM dim_date)
        + row_number() OVER (PARTITION BY min(date_id) ORDER BY min(row_id))) AS date_key
    FROM new_lines LEFT JOIN dim_date ON full_date = order_date
    GROUP BY order_date
), places AS (
    SELECT l.region, l.state, l.city, l.postal_code, l.country, coalesce(min(region_id),
        (SELECT coalesce(max(region_id), 0) FROM dim_region)
        + row_number() OVER (PARTITION BY min(region_id) ORDER BY min(row_id))) AS region_key
    FROM new_lines l
    LEFT JOIN dim_region r ON l.region IS NOT DISTINCT FROM r.region
        AND l.state IS NOT DISTINCT FROM r.state
        AND l.city IS NOT DISTINCT FROM r.city
        AND l.postal_code IS NOT DISTINCT FROM r.postal_code
        AND l.country IS NOT DISTINCT FROM r.country
    GROUP BY l.region, l.state, l.city, l.postal_code, l.country
)
SELECT (SELECT coalesce(max(sales_id), 0) FROM fact_sales) + row_number() OVER (ORDER BY row_id)
        AS sales_id,
    order_id, date_key AS date_id, customer_id, product_id, region_key AS region_id,
    round(sales, 2)::DECIMAL(12, 2) AS sales_amount
FROM new_lines l
JOIN dates USING (order_date)
JOIN places p ON l.region IS NOT DISTINCT FROM p.region
    AND l.state IS NOT DISTINCT FROM p.state
    AND l.city IS NOT DISTINCT FROM p.city
    AND l.postal_code IS NOT DISTINCT FROM p.postal_code
    AND l.country IS NOT DISTINCT FROM p.country
