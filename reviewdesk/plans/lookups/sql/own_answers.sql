-- uses: dated_statuses
SELECT assignee, day, assignee_role, question_uuid
FROM dated_statuses
WHERE own_answer AND assignee_role IN ('methodist', 'operator')
  AND assignee IS NOT NULL AND day IS NOT NULL AND question_uuid IS NOT NULL
