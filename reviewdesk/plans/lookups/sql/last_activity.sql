SELECT DISTINCT ON (assignee) assignee, created_at AS last_at
FROM cms_question_status
WHERE assignee IS NOT NULL
ORDER BY created_at DESC NULLS LAST
