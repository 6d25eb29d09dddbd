WITH alive AS (
    SELECT * EXCLUDE (change_type, changed_at, sent_at)
    FROM line_changes
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC) = 1
        AND change_type <> 'delete'
)
SELECT region, category, count(*) AS lines,
    coalesce(sum(round(sales, 2)), 0) AS revenue, coalesce(sum(round(profit, 2)), 0) AS profit
FROM alive
GROUP BY region, category
