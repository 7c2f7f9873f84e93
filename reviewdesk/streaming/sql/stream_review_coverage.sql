-- uses: dated_statuses assessed_direct
SELECT assignee, day, count(DISTINCT s.question_uuid) AS total_solved,
       count(DISTINCT a.question_uuid) AS assessed,
       assessed / total_solved * 100 AS percent_assessed
FROM dated_statuses s LEFT JOIN assessed_direct a ON a.question_uuid = s.question_uuid
WHERE own_answer AND assignee_role IN ('methodist', 'operator')
  AND s.question_uuid IS NOT NULL AND assignee IS NOT NULL AND day IS NOT NULL
GROUP BY assignee, day
