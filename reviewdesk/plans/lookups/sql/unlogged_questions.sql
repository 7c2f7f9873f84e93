SELECT uuid, created_at, status
FROM cms_question
WHERE NOT EXISTS (FROM cms_question_status WHERE question_uuid = uuid)
