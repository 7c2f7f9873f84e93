SELECT cms_question_uuid AS uuid, attempt_uuid, created_at
FROM cms_feedback
WHERE score = 0
  AND comment_group IS DISTINCT FROM 'Too late'
  AND created_at >= TIMESTAMP '2022-01-19 21:00:00'
  AND cms_question_uuid IS NOT NULL
  AND nullif(attempt_uuid, '00000000-0000-0000-0000-000000000000')
      IN (SELECT attempt_uuid FROM cms_question)
