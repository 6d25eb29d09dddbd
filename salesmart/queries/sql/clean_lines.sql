WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND order_date NOT LIKE '%/0000' THEN try_strptime(order_date, '%m/%d/%Y')::DATE END
            AS typed_order_date,
        CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND ship_date NOT LIKE '%/0000' THEN try_strptime(ship_date, '%m/%d/%Y')::DATE END
            AS typed_ship_date,
        CASE WHEN regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(sales AS DECIMAL(18, 4)) END AS typed_sales,
        CASE WHEN regexp_full_match(quantity, '-?[0-9]+')
            THEN try_cast(quantity AS INTEGER) END AS typed_quantity,
        CASE WHEN regexp_full_match(discount, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(discount AS DECIMAL(18, 4)) END AS typed_discount,
        CASE WHEN regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(profit AS DECIMAL(18, 4)) END AS typed_profit
    FROM (
        SELECT * REPLACE (
            nullif(order_id, '') AS order_id, nullif(ship_mode, '') AS ship_mode,
            nullif(customer_id, '') AS customer_id, nullif(customer_name, '') AS customer_name,
            nullif(segment, '') AS segment, nullif(country, '') AS country,
            nullif(city, '') AS city, nullif(state, '') AS state,
            nullif(postal_code, '') AS postal_code, nullif(region, '') AS region,
            nullif(product_id, '') AS product_id, nullif(category, '') AS category,
            nullif(sub_category, '') AS sub_category, nullif(product_name, '') AS product_name
        )
        FROM raw_lines
    )
)
SELECT row_id, order_id, typed_order_date AS order_date, typed_ship_date AS ship_date, ship_mode,
    customer_id, customer_name, segment, country, city, state,
    repeat('0', 5 - length(postal_code)) || postal_code AS postal_code,
    region, product_id, category, sub_category, product_name, typed_sales AS sales,
    typed_quantity AS quantity, typed_discount AS discount, typed_profit AS profit,
    nullif(concat_ws(',',
        CASE WHEN typed.order_date <> '' AND typed_order_date IS NULL THEN 'order_date' END,
        CASE WHEN typed.ship_date <> '' AND typed_ship_date IS NULL THEN 'ship_date' END,
        CASE WHEN typed.sales <> '' AND typed_sales IS NULL THEN 'sales' END,
        CASE WHEN typed.quantity <> '' AND typed_quantity IS NULL THEN 'quantity' END,
        CASE WHEN typed.discount <> '' AND typed_discount IS NULL THEN 'discount' END,
        CASE WHEN typed.profit <> '' AND typed_profit IS NULL THEN 'profit' END
    ), '') AS bad_columns
FROM typed
