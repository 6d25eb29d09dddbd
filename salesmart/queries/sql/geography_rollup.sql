SELECT (5 - bit_count(grouping(country, region, state, city, postal_code)))::INTEGER AS depth,
    country, region, state, city, postal_code,
    sum(sales_amount) AS revenue, sum(profit) AS profit, count(DISTINCT order_id) AS orders
FROM fact_sales JOIN dim_region USING (region_id)
GROUP BY ROLLUP (country, region, state, city, postal_code)
HAVING count(*) > 0
