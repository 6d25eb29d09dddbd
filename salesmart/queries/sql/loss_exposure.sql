-- DuckDB divides decimals as doubles, so quotients are rounded in whole numbers.
WITH sums AS (
    SELECT count(*) AS lines, count(*) FILTER (profit < 0) AS loss_lines,
        (10000 * coalesce(sum(sales) FILTER (profit < 0), 0))::HUGEINT AS lost,
        (10000 * coalesce(sum(sales), 0))::HUGEINT AS sold
    FROM order_lines
)
SELECT loss_lines,
    ((2000 * loss_lines + lines) // nullif(2 * lines, 0))::DECIMAL(36, 0) * 0.1 AS line_share_pct,
    (sign(lost) * sign(sold) * ((2000 * abs(lost) + abs(sold)) // nullif(2 * abs(sold), 0)))
        ::DECIMAL(36, 0) * 0.1 AS revenue_share_pct
FROM sums
