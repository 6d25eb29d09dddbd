WITH sorted AS (
    SELECT ship_mode, region, count(*) AS lines, count(*) FILTER (delay >= 0) AS n,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM (SELECT *, (ship_date - order_date)::INTEGER AS delay FROM order_lines)
    GROUP BY ship_mode, region
)
SELECT ship_mode, region, n AS valid_lines, lines - n AS invalid_lines,
    delays[(n + 1) // 2] AS median_days, delays[(95 * n + 99) // 100] AS p95_days,
    delays[n] AS max_days
FROM sorted
