SELECT 'fact_sales' AS table_name, count(*) AS row_count, max(sales_id) AS max_key,
    sum(sales_amount) AS revenue
FROM fact_sales
UNION ALL
SELECT 'dim_date', count(*), max(date_id), NULL FROM dim_date
UNION ALL
SELECT 'dim_customer', count(*), NULL, NULL FROM dim_customer
UNION ALL
SELECT 'dim_product', count(*), NULL, NULL FROM dim_product
UNION ALL
SELECT 'dim_region', count(*), max(region_id), NULL FROM dim_region
