SELECT * FROM raw_lines ORDER BY row_id LIMIT 5
