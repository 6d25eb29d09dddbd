WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_id FROM order_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), edges AS MATERIALIZED (
    SELECT a.product_id AS source, b.product_id AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
), nodes AS MATERIALIZED (
    SELECT source AS product_id, count(*) AS neighbours, count(*) OVER () AS n
    FROM edges GROUP BY source
), scores (step, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, target, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN edges ON source = product_id
    WHERE step < 20
    GROUP BY step, target, n
)
SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE step = 20
