WITH dates AS (
    SELECT row_number() OVER (ORDER BY min(row_id)) AS date_id, order_date
    FROM order_lines WHERE order_date IS NOT NULL GROUP BY order_date
), places AS (
    SELECT row_number() OVER (ORDER BY min(row_id)) AS region_id,
        region, state, city, postal_code, country
    FROM order_lines
    GROUP BY region, state, city, postal_code, country
)
SELECT row_number() OVER (ORDER BY row_id, region_id) AS sales_id,
    order_id, date_id, customer_id, product_id, region_id, ship_mode,
    try_cast(round(sales, 2) AS DECIMAL(12, 2)) AS sales_amount, quantity,
    try_cast(round(discount, 2) AS DECIMAL(5, 2)) AS discount,
    try_cast(round(profit, 2) AS DECIMAL(12, 2)) AS profit
FROM order_lines l
LEFT JOIN dates USING (order_date)
JOIN places p ON l.region IS NOT DISTINCT FROM p.region
    AND l.state IS NOT DISTINCT FROM p.state
    AND l.city IS NOT DISTINCT FROM p.city
    AND l.postal_code IS NOT DISTINCT FROM p.postal_code
