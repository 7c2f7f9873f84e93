SELECT from_status, to_status, count(*) AS moves, count(DISTINCT question_uuid) AS questions,
       avg(took) AS mean_seconds, max(took) AS max_seconds
FROM (
    SELECT question_uuid, status AS from_status, lead(status) OVER life AS to_status,
           (epoch_us(lead(created_at) OVER life) - epoch_us(created_at)) // 1000000 AS took
    FROM (SELECT DISTINCT question_uuid, created_at, status FROM cms_question_status)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW life AS (PARTITION BY question_uuid
                    ORDER BY created_at, status IN ('answered', 'failed', 'canceled'), status))
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
