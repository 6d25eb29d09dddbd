SELECT count(*) AS row_count, 21 AS column_count FROM raw_lines
