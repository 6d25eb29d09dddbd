-- DuckDB divides decimals as doubles, so quotients are rounded in whole numbers.
WITH sums AS (
    SELECT category, segment, discount, count(*) AS lines,
        count(*) FILTER (l.profit < 0) AS loss_lines,
        coalesce(sum(sales), 0) AS revenue, coalesce(sum(l.profit), 0) AS profit,
        coalesce(sum(sales) FILTER (l.profit < 0), 0) AS loss_revenue
    FROM order_lines l
    GROUP BY category, segment, discount
)
SELECT * EXCLUDE (earned, sold),
    (sign(earned) * sign(sold) * ((20000 * abs(earned) + abs(sold)) // nullif(2 * abs(sold), 0)))
        ::DECIMAL(36, 0) * 0.01 AS margin_pct
FROM (SELECT *, (10000 * profit)::HUGEINT AS earned, (10000 * revenue)::HUGEINT AS sold FROM sums)
