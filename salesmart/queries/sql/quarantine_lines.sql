SELECT row_id, order_id, concat_ws(',',
    CASE WHEN
        order_id IS NULL OR order_date IS NULL OR customer_id IS NULL OR customer_name IS NULL
        OR segment IS NULL OR country IS NULL OR city IS NULL OR state IS NULL OR region IS NULL
        OR product_id IS NULL OR category IS NULL OR sub_category IS NULL OR product_name IS NULL
        OR sales IS NULL OR quantity IS NULL OR profit IS NULL
    THEN 'missing' END,
    CASE WHEN quantity <= 0 THEN 'quantity' END,
    CASE WHEN sales < 0 THEN 'sales' END,
    CASE WHEN
        length(postal_code) > 10 OR length(order_id) > 20 OR length(customer_id) > 20
        OR length(product_id) > 20 OR length(ship_mode) > 30 OR length(segment) > 50
        OR length(country) > 50 OR length(state) > 50 OR length(region) > 50
        OR length(category) > 50 OR length(sub_category) > 50 OR length(customer_name) > 100
        OR length(city) > 100 OR length(product_name) > 200 OR abs(round(discount, 2)) >= 1000
        OR abs(round(sales, 2)) >= 10000000000 OR abs(round(profit, 2)) >= 10000000000
    THEN 'limit' END) AS reasons
FROM branch_lines
WHERE reasons <> ''
