WITH inserts AS (
    SELECT DISTINCT * FROM line_changes WHERE change_type = 'insert'
), gaps AS (
    SELECT *, changed_at > INTERVAL 30 MINUTES
        + lag(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS after_silence
    FROM inserts WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY customer_id ORDER BY changed_at)
        AS session_no
    FROM gaps
)
SELECT customer_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
    count(*) AS lines, coalesce(sum(sales), 0) AS revenue
FROM numbered
GROUP BY customer_id, session_no
