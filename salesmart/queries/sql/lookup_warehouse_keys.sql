SELECT row_id, date_id, region_id, date_id IS NULL OR region_id IS NULL AS unmatched
FROM order_lines l
LEFT JOIN dim_date ON full_date = order_date
LEFT JOIN dim_region r ON l.region IS NOT DISTINCT FROM r.region
    AND l.state IS NOT DISTINCT FROM r.state
    AND l.city IS NOT DISTINCT FROM r.city
    AND l.postal_code IS NOT DISTINCT FROM r.postal_code
