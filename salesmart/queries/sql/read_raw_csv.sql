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
SELECT file_id, line_no,
    fields[1] AS row_id, fields[2] AS order_id, fields[3] AS order_date, fields[4] AS ship_date,
    fields[5] AS ship_mode, fields[6] AS customer_id, fields[7] AS customer_name,
    fields[8] AS segment, fields[9] AS country, fields[10] AS city, fields[11] AS state,
    fields[12] AS postal_code, fields[13] AS region, fields[14] AS product_id,
    fields[15] AS category, fields[16] AS sub_category, fields[17] AS product_name,
    fields[18] AS sales, fields[19] AS quantity, fields[20] AS discount, fields[21] AS profit,
    CASE WHEN fields IS NULL THEN text END AS malformed_line
FROM records
