SELECT * EXCLUDE (change_type, changed_at, sent_at)
FROM line_changes
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC) = 1
    AND change_type <> 'delete'
