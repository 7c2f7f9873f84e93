SELECT question_uuid, assignee
FROM cms_question_status
WHERE question_uuid IS NOT NULL AND assignee IS NOT NULL
GROUP BY ALL
HAVING bool_or(status = 'assigned') AND NOT bool_or(status IN ('answered', 'failed', 'canceled'))
