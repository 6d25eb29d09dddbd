WITH inserts AS (
    SELECT DISTINCT * FROM line_changes WHERE change_type = 'insert'
)
SELECT change_id, row_id, c.segment, p.product_name, p.category, region_id,
    c.customer_id IS NULL OR p.product_id IS NULL OR region_id IS NULL AS unmatched
FROM inserts i
LEFT JOIN dim_customer c ON c.customer_id = i.customer_id
LEFT JOIN dim_product p ON p.product_id = i.product_id
LEFT JOIN dim_region r ON i.region IS NOT DISTINCT FROM r.region
    AND i.state IS NOT DISTINCT FROM r.state
    AND i.city IS NOT DISTINCT FROM r.city
    AND i.postal_code IS NOT DISTINCT FROM r.postal_code
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY region_id) = 1
