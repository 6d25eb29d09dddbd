-- DuckDB divides decimals as doubles, so quotients are rounded in whole numbers.
WITH usable AS (
    SELECT DISTINCT row_id, product_id, (sales::DECIMAL(38, 4) * 10000)::HUGEINT AS paid,
        quantity * ((1 - discount) * 10000)::HUGEINT AS units
    FROM order_lines
    WHERE product_id IS NOT NULL AND sales >= 0 AND quantity > 0 AND discount >= 0 AND discount < 1
), priced AS (
    SELECT row_id, product_id,
        ((200 * paid + units) // nullif(2 * units, 0))::DECIMAL(36, 0) * 0.01 AS unit_price
    FROM usable
), medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id HAVING count(*) >= 5
)
SELECT row_id, product_id, unit_price, median_price,
    CASE WHEN unit_price > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (product_id)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
