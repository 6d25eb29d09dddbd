WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date, row_id) AS place,
        row_number() OVER (PARTITION BY product_id, product_name ORDER BY order_date, row_id)
            AS place_in_name
    FROM (SELECT DISTINCT row_id, product_id, product_name, order_date FROM order_lines)
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND order_date IS NOT NULL
), runs AS (
    SELECT product_id, product_name, min(place) AS start, min(order_date) AS valid_from,
        count(*) AS lines
    FROM placed
    GROUP BY product_id, product_name, place - place_in_name
)
SELECT product_id, row_number() OVER history AS version, product_name, valid_from,
    lead(valid_from) OVER history AS valid_to, lines
FROM runs
WINDOW history AS (PARTITION BY product_id ORDER BY start)
