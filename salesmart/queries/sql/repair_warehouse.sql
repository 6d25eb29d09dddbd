WITH offered AS (
    SELECT *, true AS is_stored FROM fact_sales
    UNION ALL
    SELECT *, false FROM staged_facts
), judged AS (
    SELECT *, CASE
        WHEN sales_id IS NULL OR order_id IS NULL OR date_id IS NULL OR customer_id IS NULL
            OR product_id IS NULL OR region_id IS NULL OR sales_amount IS NULL
            OR quantity IS NULL OR profit IS NULL THEN 'not_null'
        WHEN length(order_id) > 20 OR length(customer_id) > 20 OR length(product_id) > 20
            OR length(ship_mode) > 30 THEN 'max_length'
        WHEN date_id NOT IN (SELECT date_id FROM dim_date)
            OR customer_id NOT IN (SELECT customer_id FROM dim_customer)
            OR product_id NOT IN (SELECT product_id FROM dim_product)
            OR region_id NOT IN (SELECT region_id FROM dim_region) THEN 'foreign_key'
        WHEN quantity <= 0 OR sales_amount < 0 THEN 'range'
    END AS fault
    FROM offered
)
SELECT * EXCLUDE (is_stored, fault), CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN is_stored THEN 'kept'
    WHEN NOT bool_or(is_stored) OVER rivals AND row_number() OVER rivals = 1
        AND count(DISTINCT (
            order_id, date_id, customer_id, product_id, region_id, ship_mode, sales_amount,
            quantity, discount, profit
        )) OVER rivals = 1 THEN 'kept'
    ELSE 'duplicate_key'
END AS outcome
FROM judged
WINDOW rivals AS (PARTITION BY sales_id, fault)
