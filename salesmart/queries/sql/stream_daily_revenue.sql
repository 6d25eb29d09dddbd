WITH inserts AS (
    SELECT DISTINCT * FROM line_changes WHERE change_type = 'insert'
)
SELECT changed_at::DATE AS sales_day, region, count(*) AS lines,
    count(*) FILTER (late) AS late_lines,
    coalesce(sum(sales) FILTER (NOT late), 0) AS on_time_revenue,
    coalesce(sum(sales) FILTER (late), 0) AS late_revenue
FROM (SELECT *, sent_at::DATE - changed_at::DATE >= 2 AS late FROM inserts)
GROUP BY sales_day, region
