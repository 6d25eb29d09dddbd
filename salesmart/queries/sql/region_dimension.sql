SELECT row_number() OVER (ORDER BY min(row_id)) AS region_id,
    region, state, city, postal_code, country
FROM order_lines
GROUP BY region, state, city, postal_code, country
