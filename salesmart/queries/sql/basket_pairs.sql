WITH items AS (
    SELECT DISTINCT order_id, product_id FROM order_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
    a.baskets AS orders_a, b.baskets AS orders_b, count(*) / a.baskets AS confidence,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
