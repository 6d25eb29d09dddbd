SELECT column_name, missing
FROM (SELECT count(*) - count(nullif(COLUMNS(*)::VARCHAR, '')) FROM branch_lines)
UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
ORDER BY missing DESC, column_name
