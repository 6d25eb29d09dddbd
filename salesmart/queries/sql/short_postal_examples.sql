SELECT state, city, postal_code, min(row_id) AS first_row_id
FROM raw_lines
WHERE length(postal_code) = 4
GROUP BY state, city, postal_code
ORDER BY first_row_id
LIMIT 10
