SELECT DISTINCT i.change_id AS insert_id, c.change_id AS correction_id, row_id, c.change_type,
    CASE WHEN c.change_type = 'update' THEN coalesce(c.sales, 0) ELSE 0 END::DECIMAL(38, 4)
        - coalesce(i.sales, 0) AS sales_change
FROM line_changes i JOIN line_changes c USING (row_id)
WHERE i.change_type = 'insert' AND c.change_type IN ('update', 'delete')
    AND c.changed_at BETWEEN i.changed_at AND i.changed_at + INTERVAL 24 HOURS
