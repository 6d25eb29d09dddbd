-- DuckDB divides decimals as doubles, so quotients are rounded in whole numbers.
WITH nodes AS (
    SELECT (3 - bit_count(grouping(category, sub_category, product_name)))::INTEGER AS depth,
        category, sub_category, product_name,
        sum(quantity)::BIGINT AS units, sum(sales_amount) AS revenue, sum(profit) AS profit
    FROM fact_sales JOIN dim_product USING (product_id)
    GROUP BY ROLLUP (category, sub_category, product_name)
    HAVING count(*) > 0
), with_siblings AS (
    SELECT *, (100 * revenue)::HUGEINT AS own,
        CASE WHEN depth > 0 THEN (100 * sum(revenue) OVER (
            PARTITION BY depth, CASE WHEN depth > 1 THEN category END,
                CASE WHEN depth > 2 THEN sub_category END))::HUGEINT END AS parent
    FROM nodes
)
SELECT * EXCLUDE (own, parent),
    (sign(own) * sign(parent) * ((20000 * abs(own) + abs(parent)) // nullif(2 * abs(parent), 0)))
        ::DECIMAL(36, 0) * 0.01 AS parent_share_pct
FROM with_siblings
