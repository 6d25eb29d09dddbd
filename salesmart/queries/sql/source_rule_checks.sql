SELECT rule, violations, violations = 0 AS passed, rule = 'postal_width' AS blocking
FROM (
    SELECT
        count(*) FILTER (postal_code IS NULL OR length(postal_code) <> 5) AS postal_width,
        count(*) FILTER (ship_date < order_date) AS ship_before_order,
        count(*) FILTER (sales < 0) AS negative_sales,
        count(*) FILTER (quantity <= 0) AS quantity_not_positive,
        count(*) FILTER (discount < 0 OR discount > 1) AS discount_out_of_range
    FROM branch_lines
) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
