SELECT product_id, product_name, category, sub_category
FROM order_lines
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_id) = 1
