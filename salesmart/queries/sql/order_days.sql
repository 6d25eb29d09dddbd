WITH parsed AS (
    SELECT order_date,
        CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND order_date NOT LIKE '%/0000' THEN try_strptime(order_date, '%m/%d/%Y')::DATE END
            AS slash,
        CASE WHEN order_date NOT LIKE '0000%' AND regexp_full_match(order_date,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
            THEN try_strptime(order_date[1:10], '%Y-%m-%d')::DATE END AS iso
    FROM raw_lines
)
SELECT
    CASE WHEN coalesce(order_date, '') = '' THEN 'missing'
         WHEN slash IS NOT NULL THEN 'slash'
         WHEN iso IS NOT NULL THEN 'iso'
         ELSE 'invalid' END AS date_form,
    coalesce(slash, iso) AS order_day,
    count(*) AS lines
FROM parsed
GROUP BY date_form, order_day
