WITH facts AS (
    FROM fact_sales UNION ALL FROM staged_facts
), counted (table_name, check_name, subject, violations) AS (
    SELECT 'dim_date', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM dim_date)
    UNPIVOT (violations FOR subject IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_date', 'max_length', * FROM (
        SELECT count(*) FILTER (length(month_name) > 20) AS month_name,
            count(*) FILTER (length(day_of_week) > 10) AS day_of_week
        FROM dim_date
    ) UNPIVOT (violations FOR subject IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_date', 'unique', 'date_id', count(*)
    FROM (SELECT 1 FROM dim_date GROUP BY date_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_date', 'unique', 'full_date', count(*)
    FROM (SELECT 1 FROM dim_date GROUP BY full_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_customer', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM dim_customer)
    UNPIVOT (violations FOR subject IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_customer', 'max_length', * FROM (
        SELECT count(*) FILTER (length(customer_id) > 20) AS customer_id,
            count(*) FILTER (length(customer_name) > 100) AS customer_name,
            count(*) FILTER (length(segment) > 50) AS segment
        FROM dim_customer
    ) UNPIVOT (violations FOR subject IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_customer', 'unique', 'customer_id', count(*)
    FROM (SELECT 1 FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_product', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM dim_product)
    UNPIVOT (violations FOR subject IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_product', 'max_length', * FROM (
        SELECT count(*) FILTER (length(product_id) > 20) AS product_id,
            count(*) FILTER (length(product_name) > 200) AS product_name,
            count(*) FILTER (length(category) > 50) AS category,
            count(*) FILTER (length(sub_category) > 50) AS sub_category
        FROM dim_product
    ) UNPIVOT (violations FOR subject IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_product', 'unique', 'product_id', count(*)
    FROM (SELECT 1 FROM dim_product GROUP BY product_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_region', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (postal_code))) FROM dim_region)
    UNPIVOT (violations FOR subject IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_region', 'max_length', * FROM (
        SELECT count(*) FILTER (length(region) > 50) AS region,
            count(*) FILTER (length(state) > 50) AS state,
            count(*) FILTER (length(city) > 100) AS city,
            count(*) FILTER (length(postal_code) > 10) AS postal_code,
            count(*) FILTER (length(country) > 50) AS country
        FROM dim_region
    ) UNPIVOT (violations FOR subject IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_region', 'unique', 'region_id', count(*)
    FROM (SELECT 1 FROM dim_region GROUP BY region_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'fact_sales', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (ship_mode, discount))) FROM facts)
    UNPIVOT (violations FOR subject IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_sales', 'max_length', * FROM (
        SELECT count(*) FILTER (length(order_id) > 20) AS order_id,
            count(*) FILTER (length(customer_id) > 20) AS customer_id,
            count(*) FILTER (length(product_id) > 20) AS product_id,
            count(*) FILTER (length(ship_mode) > 30) AS ship_mode
        FROM facts
    ) UNPIVOT (violations FOR subject IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_sales', 'unique', 'sales_id', count(*)
    FROM (SELECT 1 FROM facts GROUP BY sales_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'fact_sales', 'foreign_key', 'date_id', count(*)
    FROM facts ANTI JOIN dim_date USING (date_id)
    UNION ALL
    SELECT 'fact_sales', 'foreign_key', 'customer_id', count(*)
    FROM facts ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'fact_sales', 'foreign_key', 'product_id', count(*)
    FROM facts ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'fact_sales', 'foreign_key', 'region_id', count(*)
    FROM facts ANTI JOIN dim_region USING (region_id)
    UNION ALL
    SELECT 'fact_sales', 'precision', 'sales_amount', count(*)
    FROM facts WHERE abs(sales_amount) >= 10000000000
    UNION ALL
    SELECT 'fact_sales', 'precision', 'discount', count(*)
    FROM facts WHERE abs(discount) >= 1000
    UNION ALL
    SELECT 'fact_sales', 'precision', 'profit', count(*)
    FROM facts WHERE abs(profit) >= 10000000000
)
SELECT *, violations = 0 AS passed FROM counted
