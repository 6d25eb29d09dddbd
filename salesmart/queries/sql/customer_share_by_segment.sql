SELECT segment, customers,
    ((2000 * customers + everyone) // nullif(2 * everyone, 0))::DECIMAL(36, 0) * 0.1 AS share_pct
FROM (
    SELECT segment, count(*) AS customers, (SELECT count(*) FROM dim_customer) AS everyone
    FROM dim_customer
    GROUP BY segment
)
