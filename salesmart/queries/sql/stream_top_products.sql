WITH inserts AS (
    SELECT DISTINCT * FROM line_changes WHERE change_type = 'insert'
), windows AS (
    SELECT window_start, category, product_name, sum(sales) AS revenue
    FROM (SELECT *, changed_at::DATE - unnest(range(7))::INTEGER AS window_start FROM inserts)
    WHERE category IS NOT NULL AND product_name IS NOT NULL AND sales IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (rank() OVER (PARTITION BY window_start, category ORDER BY revenue DESC))::INTEGER
        AS category_rank
FROM windows
QUALIFY category_rank <= 3
