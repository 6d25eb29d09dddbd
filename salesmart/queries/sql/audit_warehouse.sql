WITH facts AS (
    FROM fact_sales UNION ALL FROM staged_facts
), counted (check_name, subject, violations) AS (
    SELECT 'unique', 'dim_date', count(*)
    FROM (SELECT 1 FROM dim_date GROUP BY date_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique', 'dim_customer', count(*)
    FROM (SELECT 1 FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique', 'dim_product', count(*)
    FROM (SELECT 1 FROM dim_product GROUP BY product_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique', 'dim_region', count(*)
    FROM (SELECT 1 FROM dim_region GROUP BY region_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique', 'fact_sales', count(*)
    FROM (SELECT 1 FROM facts GROUP BY sales_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'foreign_key', 'date_id', count(*)
    FROM facts ANTI JOIN dim_date USING (date_id)
    UNION ALL
    SELECT 'foreign_key', 'customer_id', count(*)
    FROM facts ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'foreign_key', 'product_id', count(*)
    FROM facts ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'foreign_key', 'region_id', count(*)
    FROM facts ANTI JOIN dim_region USING (region_id)
    UNION ALL
    SELECT 'range', 'quantity', count(*) FILTER (quantity <= 0) FROM facts
    UNION ALL
    SELECT 'range', 'sales_amount', count(*) FILTER (sales_amount < 0) FROM facts
    UNION ALL
    SELECT 'complete', 'fact_sales', count(*) - count(
        order_id || date_id || customer_id || product_id || region_id || sales_amount || quantity)
    FROM facts
    UNION ALL
    SELECT 'row_count', 'fact_sales', abs(count(*) - (SELECT count(*) FROM order_lines)) FROM facts
    UNION ALL
    SELECT 'lines_per_order', 'fact_sales',
        CASE WHEN count(*) / nullif(count(DISTINCT order_id), 0) BETWEEN 1.5 AND 2.5
             THEN 0 ELSE 1 END
    FROM facts
)
SELECT *, violations = 0 AS passed FROM counted
