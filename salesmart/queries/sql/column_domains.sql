SELECT 'ship_mode' AS column_name, count(DISTINCT ship_mode) AS distinct_values,
    count(*) - count(ship_mode) AS null_values,
    NULL::DECIMAL(18, 4) AS min_value, NULL::DECIMAL(18, 4) AS max_value
FROM order_lines
UNION ALL
SELECT 'segment' AS column_name, count(DISTINCT segment) AS distinct_values,
    count(*) - count(segment) AS null_values,
    NULL::DECIMAL(18, 4) AS min_value, NULL::DECIMAL(18, 4) AS max_value
FROM order_lines
UNION ALL
SELECT 'country' AS column_name, count(DISTINCT country) AS distinct_values,
    count(*) - count(country) AS null_values,
    NULL::DECIMAL(18, 4) AS min_value, NULL::DECIMAL(18, 4) AS max_value
FROM order_lines
UNION ALL
SELECT 'region' AS column_name, count(DISTINCT region) AS distinct_values,
    count(*) - count(region) AS null_values,
    NULL::DECIMAL(18, 4) AS min_value, NULL::DECIMAL(18, 4) AS max_value
FROM order_lines
UNION ALL
SELECT 'category' AS column_name, count(DISTINCT category) AS distinct_values,
    count(*) - count(category) AS null_values,
    NULL::DECIMAL(18, 4) AS min_value, NULL::DECIMAL(18, 4) AS max_value
FROM order_lines
UNION ALL
SELECT 'sub_category' AS column_name, count(DISTINCT sub_category) AS distinct_values,
    count(*) - count(sub_category) AS null_values,
    NULL::DECIMAL(18, 4) AS min_value, NULL::DECIMAL(18, 4) AS max_value
FROM order_lines
UNION ALL
SELECT 'sales' AS column_name, count(DISTINCT sales) AS distinct_values,
    count(*) - count(sales) AS null_values,
    min(sales)::DECIMAL(18, 4) AS min_value, max(sales)::DECIMAL(18, 4) AS max_value
FROM order_lines
UNION ALL
SELECT 'quantity' AS column_name, count(DISTINCT quantity) AS distinct_values,
    count(*) - count(quantity) AS null_values,
    min(quantity)::DECIMAL(18, 4) AS min_value, max(quantity)::DECIMAL(18, 4) AS max_value
FROM order_lines
UNION ALL
SELECT 'discount' AS column_name, count(DISTINCT discount) AS distinct_values,
    count(*) - count(discount) AS null_values,
    min(discount)::DECIMAL(18, 4) AS min_value, max(discount)::DECIMAL(18, 4) AS max_value
FROM order_lines
UNION ALL
SELECT 'profit' AS column_name, count(DISTINCT profit) AS distinct_values,
    count(*) - count(profit) AS null_values,
    min(profit)::DECIMAL(18, 4) AS min_value, max(profit)::DECIMAL(18, 4) AS max_value
FROM order_lines
