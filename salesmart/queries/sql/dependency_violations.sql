SELECT 'customer_id' AS key_column, 'customer_name' AS value_column,
    count(*) AS key_count, count(*) FILTER (n > 1) AS violating_keys
FROM (
    SELECT count(DISTINCT nullif(customer_name, '')) AS n
    FROM raw_lines WHERE customer_id <> '' GROUP BY customer_id
)
UNION ALL
SELECT 'customer_id' AS key_column, 'segment' AS value_column,
    count(*) AS key_count, count(*) FILTER (n > 1) AS violating_keys
FROM (
    SELECT count(DISTINCT nullif(segment, '')) AS n
    FROM raw_lines WHERE customer_id <> '' GROUP BY customer_id
)
UNION ALL
SELECT 'product_id' AS key_column, 'product_name' AS value_column,
    count(*) AS key_count, count(*) FILTER (n > 1) AS violating_keys
FROM (
    SELECT count(DISTINCT nullif(product_name, '')) AS n
    FROM raw_lines WHERE product_id <> '' GROUP BY product_id
)
UNION ALL
SELECT 'product_id' AS key_column, 'category' AS value_column,
    count(*) AS key_count, count(*) FILTER (n > 1) AS violating_keys
FROM (
    SELECT count(DISTINCT nullif(category, '')) AS n
    FROM raw_lines WHERE product_id <> '' GROUP BY product_id
)
UNION ALL
SELECT 'product_id' AS key_column, 'sub_category' AS value_column,
    count(*) AS key_count, count(*) FILTER (n > 1) AS violating_keys
FROM (
    SELECT count(DISTINCT nullif(sub_category, '')) AS n
    FROM raw_lines WHERE product_id <> '' GROUP BY product_id
)
