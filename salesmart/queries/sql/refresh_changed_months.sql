WITH alive AS (
    SELECT DISTINCT * FROM order_lines ANTI JOIN line_changes USING (row_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_type, changed_at, sent_at)
    FROM line_changes
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC) = 1
        AND change_type <> 'delete'
), touched AS (
    SELECT order_date FROM line_changes
    UNION
    SELECT order_date FROM order_lines SEMI JOIN line_changes USING (row_id)
), summary AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, product_id,
        count(*) AS lines, coalesce(sum(sales), 0) AS revenue
    FROM alive
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY month_start, product_id
)
SELECT *, EXISTS (FROM touched WHERE date_trunc('month', order_date) = month_start) AS rewritten
FROM summary
