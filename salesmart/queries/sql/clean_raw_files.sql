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
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(row_id, '-?[0-9]+')
            THEN try_cast(row_id AS BIGINT) END AS typed_row_id,
        CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND order_date NOT LIKE '%/0000' THEN try_strptime(order_date, '%m/%d/%Y')::DATE END
            AS typed_order_date,
        CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND ship_date NOT LIKE '%/0000' THEN try_strptime(ship_date, '%m/%d/%Y')::DATE END
            AS typed_ship_date,
        CASE WHEN regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(sales AS DECIMAL(18, 4)) END AS typed_sales,
        CASE WHEN regexp_full_match(quantity, '-?[0-9]+')
            THEN try_cast(quantity AS INTEGER) END AS typed_quantity,
        CASE WHEN regexp_full_match(discount, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(discount AS DECIMAL(18, 4)) END AS typed_discount,
        CASE WHEN regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(profit AS DECIMAL(18, 4)) END AS typed_profit
    FROM (
        SELECT file_id, line_no, fields IS NULL AS malformed,
            fields[1] AS row_id, fields[2] AS order_id, fields[3] AS order_date,
            fields[4] AS ship_date, fields[5] AS ship_mode, fields[6] AS customer_id,
            fields[7] AS customer_name, fields[8] AS segment, fields[9] AS country,
            fields[10] AS city, fields[11] AS state, fields[12] AS postal_code,
            fields[13] AS region, fields[14] AS product_id, fields[15] AS category,
            fields[16] AS sub_category, fields[17] AS product_name, fields[18] AS sales,
            fields[19] AS quantity, fields[20] AS discount, fields[21] AS profit
        FROM records
    )
), extract_lines AS (
    SELECT file_id, line_no,
        typed_row_id AS row_id, order_id, typed_order_date AS order_date,
        typed_ship_date AS ship_date, ship_mode, customer_id, customer_name, segment, country,
        city, state, lpad(postal_code, 5, '0') AS postal_code, region, product_id, category,
        sub_category, product_name, typed_sales AS sales, typed_quantity AS quantity,
        typed_discount AS discount, typed_profit AS profit
    FROM typed
    WHERE file_id NOT IN (
        SELECT file_id FROM typed
        WHERE malformed OR postal_code IS NULL OR length(postal_code) > 5
          OR (row_id IS NOT NULL AND typed_row_id IS NULL)
          OR (order_date IS NOT NULL AND typed_order_date IS NULL)
          OR (ship_date IS NOT NULL AND typed_ship_date IS NULL)
          OR (sales IS NOT NULL AND typed_sales IS NULL)
          OR (quantity IS NOT NULL AND typed_quantity IS NULL)
          OR (discount IS NOT NULL AND typed_discount IS NULL)
          OR (profit IS NOT NULL AND typed_profit IS NULL)
    )
)
SELECT * EXCLUDE (line_no) FROM extract_lines
