WITH copies AS (
    SELECT 'all_columns' AS scope, n
    FROM (SELECT *, count(*) AS n FROM raw_lines GROUP BY ALL)
    UNION ALL
    SELECT 'without_row_id', n
    FROM (SELECT * EXCLUDE (row_id), count(*) AS n FROM raw_lines GROUP BY ALL)
)
SELECT scopes.scope, count(n) AS duplicated_groups,
    coalesce(sum(n), 0)::BIGINT AS rows_in_groups,
    coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
FROM (VALUES ('all_columns'), ('without_row_id')) scopes (scope)
LEFT JOIN copies ON copies.scope = scopes.scope AND n > 1
GROUP BY scopes.scope
