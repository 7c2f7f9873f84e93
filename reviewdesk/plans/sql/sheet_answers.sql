-- uses: dated_statuses
SELECT created_at, question_uuid, assignee
FROM dated_statuses
WHERE own_answer AND assignee_role = 'methodist'
  AND day BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'
