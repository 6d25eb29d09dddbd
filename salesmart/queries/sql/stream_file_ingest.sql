WITH decoded AS (
    -- Casting a blob to text spells each special byte as \xNN, and NN is its Latin-1 code point.
    SELECT file_id, array_to_string(list_transform(
        string_split(content::VARCHAR, '\x'),
        lambda piece, i: CASE WHEN i = 1 THEN piece
                              ELSE chr(('0x' || piece[1:2])::INTEGER) || piece[3:] END), '') AS body
    FROM raw_files
), numbered AS (
    SELECT file_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS texts FROM decoded)
), records AS (
    SELECT file_id, line_no, text,
        CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),){21}') THEN
            list_transform(
                regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                                          ELSE field END, ''))
        END AS fields
    FROM numbered
    WHERE line_no > 1 AND text <> ''
)
SELECT file_id, count(fields) AS good_lines, count(text) - count(fields) AS malformed_lines,
    coalesce(sum(CASE WHEN regexp_full_match(fields[18], '-?[0-9]{1,14}(\.[0-9]{1,4})?')
                      THEN fields[18]::DECIMAL(18, 4) END), 0) AS control_total
FROM raw_files LEFT JOIN records USING (file_id)
GROUP BY file_id
