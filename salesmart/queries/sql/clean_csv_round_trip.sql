SELECT * REPLACE (
    nullif(order_id, '') AS order_id, nullif(ship_mode, '') AS ship_mode,
    nullif(customer_id, '') AS customer_id, nullif(customer_name, '') AS customer_name,
    nullif(segment, '') AS segment, nullif(country, '') AS country, nullif(city, '') AS city,
    nullif(state, '') AS state, nullif(postal_code, '') AS postal_code,
    nullif(region, '') AS region, nullif(product_id, '') AS product_id,
    nullif(category, '') AS category, nullif(sub_category, '') AS sub_category,
    nullif(product_name, '') AS product_name
)
FROM branch_lines
