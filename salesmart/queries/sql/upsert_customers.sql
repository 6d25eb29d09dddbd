WITH incoming AS (
    SELECT customer_id, customer_name, segment
    FROM order_lines
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id DESC) = 1
)
SELECT customer_id, coalesce(i.customer_name, s.customer_name) AS customer_name,
    coalesce(i.segment, s.segment) AS segment,
    CASE WHEN s.customer_id IS NULL THEN 'inserted'
         WHEN i.customer_id IS NULL THEN 'kept'
         WHEN i.customer_name = s.customer_name AND i.segment = s.segment THEN 'unchanged'
         ELSE 'updated' END AS action
FROM dim_customer s FULL JOIN incoming i USING (customer_id)
