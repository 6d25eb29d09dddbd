SELECT DISTINCT change_id, row_id,
    CASE WHEN change_type = 'delete' THEN 'accepted'
         WHEN change_type NOT IN ('insert', 'update') THEN 'unknown_type'
         WHEN coalesce(order_id, '') = '' OR coalesce(customer_id, '') = ''
           OR coalesce(product_id, '') = '' OR coalesce(region, '') = ''
           OR order_date IS NULL OR sales IS NULL OR quantity IS NULL THEN 'missing_value'
         WHEN quantity <= 0 OR sales < 0 THEN 'bad_measure'
         ELSE 'accepted' END AS outcome
FROM line_changes
