-- uses: dated_statuses
SELECT day, status, count(*) AS row_count, count(DISTINCT question_uuid) AS questions,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM dated_statuses
WHERE day IS NOT NULL
GROUP BY day, status
