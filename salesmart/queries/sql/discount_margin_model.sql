WITH points AS (
    SELECT DISTINCT row_id, sub_category, discount, profit / sales AS margin
    FROM order_lines
    WHERE sub_category IS NOT NULL AND profit IS NOT NULL AND sales > 0 AND discount BETWEEN 0 AND 1
)
SELECT sub_category, count(*) AS lines,
    CASE WHEN count(DISTINCT discount) > 1 THEN regr_intercept(margin, discount) END AS intercept,
    CASE WHEN count(DISTINCT discount) > 1 THEN regr_slope(margin, discount) END AS slope,
    CASE WHEN slope < -0.000001 THEN -intercept / slope END AS break_even_discount
FROM points
GROUP BY sub_category
