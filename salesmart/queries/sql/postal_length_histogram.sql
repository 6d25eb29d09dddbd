SELECT length(postal_code)::INTEGER AS code_length, count(*) AS lines
FROM raw_lines
GROUP BY code_length
ORDER BY lines DESC, code_length NULLS FIRST
