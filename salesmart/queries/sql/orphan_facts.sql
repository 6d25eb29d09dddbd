SELECT 'date_id' AS key_column, date_id::VARCHAR AS key_value,
    count(*) AS facts, coalesce(sum(sales_amount), 0) AS revenue
FROM staged_facts ANTI JOIN dim_date USING (date_id)
GROUP BY date_id
UNION ALL
SELECT 'customer_id' AS key_column, customer_id::VARCHAR AS key_value,
    count(*) AS facts, coalesce(sum(sales_amount), 0) AS revenue
FROM staged_facts ANTI JOIN dim_customer USING (customer_id)
GROUP BY customer_id
UNION ALL
SELECT 'product_id' AS key_column, product_id::VARCHAR AS key_value,
    count(*) AS facts, coalesce(sum(sales_amount), 0) AS revenue
FROM staged_facts ANTI JOIN dim_product USING (product_id)
GROUP BY product_id
UNION ALL
SELECT 'region_id' AS key_column, region_id::VARCHAR AS key_value,
    count(*) AS facts, coalesce(sum(sales_amount), 0) AS revenue
FROM staged_facts ANTI JOIN dim_region USING (region_id)
GROUP BY region_id
