WITH dated AS (
    FROM fact_sales JOIN dim_date USING (date_id)
), named AS (
    FROM fact_sales JOIN dim_product USING (product_id)
), bought AS (
    FROM fact_sales JOIN dim_customer USING (customer_id)
), written (report, revenue) AS (
    SELECT 'global_kpis', sum(sales_amount) FROM fact_sales
    UNION ALL
    SELECT 'sales_by_region_category', sum(sales_amount)
    FROM named JOIN dim_region USING (region_id) GROUP BY region, category
    UNION ALL
    SELECT 'monthly_revenue', sum(sales_amount) FROM dated GROUP BY year, month, month_name
    UNION ALL
    (SELECT 'top_products', sum(sales_amount) FROM named
     GROUP BY product_name ORDER BY 2 DESC LIMIT 10)
    UNION ALL
    (SELECT 'top_customers', sum(sales_amount) FROM bought
     GROUP BY customer_name, segment ORDER BY 2 DESC LIMIT 10)
    UNION ALL
    SELECT 'basket_by_segment', NULL FROM bought GROUP BY segment
    UNION ALL
    SELECT 'growth_mom', sum(sales_amount) FROM dated GROUP BY year, month
    UNION ALL
    SELECT 'growth_yoy', sum(sales_amount) FROM dated GROUP BY year
    UNION ALL
    SELECT 'top_products_per_category', sum(sales_amount) FROM named GROUP BY category, product_name
    QUALIFY rank() OVER (PARTITION BY category ORDER BY sum(sales_amount) DESC) <= 3
    UNION ALL
    SELECT 'moving_average', sum(sales_amount) FROM dated GROUP BY year, month
), reports AS (
    SELECT unnest([
        'global_kpis', 'sales_by_region_category', 'monthly_revenue', 'top_products',
        'top_customers', 'basket_by_segment', 'growth_mom', 'growth_yoy',
        'top_products_per_category', 'moving_average'
    ]) AS report
)
SELECT report, count(written.report) AS row_count, sum(revenue) AS revenue_total
FROM reports LEFT JOIN written USING (report)
GROUP BY report
