-- uses: dated_statuses
SELECT assignee, count(DISTINCT question_uuid) AS answered,
       count(DISTINCT question_uuid) FILTER (NOT own_answer) AS reused
FROM dated_statuses
WHERE status = 'answered'
GROUP BY assignee
