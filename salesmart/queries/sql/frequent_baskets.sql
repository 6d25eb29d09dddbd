WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_id FROM order_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), occurrences (order_id, members, orders) AS (
    SELECT order_id, [product_id], 0::BIGINT FROM items
    UNION ALL
    SELECT order_id, list_append(members, product_id),
        count(*) OVER (PARTITION BY members, product_id) AS support
    FROM occurrences JOIN items USING (order_id)
    WHERE product_id > members[-1]
    QUALIFY support >= 5 AND support * 10000 >= (SELECT count(DISTINCT order_id) FROM items)
)
SELECT array_to_string(members, '|') AS products, len(members)::INTEGER AS set_size, orders
FROM (SELECT DISTINCT members, orders FROM occurrences)
WHERE len(members) > 1
