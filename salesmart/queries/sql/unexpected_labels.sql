WITH accepted AS (
    SELECT column_name, unnest(labels) AS label FROM (VALUES
        ('segment', ['Consumer', 'Corporate', 'Home Office']),
        ('category', ['Furniture', 'Office Supplies', 'Technology']),
        ('region', ['East', 'West', 'Central', 'South']),
        ('ship_mode', ['Standard Class', 'Second Class', 'First Class', 'Same Day'])
    ) dictionary (column_name, labels)
), seen AS (
    SELECT column_name, label, count(*) AS lines
    FROM (SELECT segment, category, region, ship_mode FROM branch_lines)
    UNPIVOT (label FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, label
)
SELECT seen.*, meant.label AS suggestion
FROM seen
ANTI JOIN accepted USING (column_name, label)
LEFT JOIN accepted meant ON meant.column_name = seen.column_name
    AND strlen(seen.label) = length(seen.label)
    AND lower(trim(seen.label, ' ')) = lower(meant.label)
