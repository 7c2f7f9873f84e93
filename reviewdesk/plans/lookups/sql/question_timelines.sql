SELECT uuid, created_at, 'asked' AS event, user_id_external AS actor FROM cms_question
UNION ALL
SELECT question_uuid, created_at, status, assignee
FROM cms_question_status WHERE question_uuid IS NOT NULL
UNION ALL
SELECT cms_question_uuid, created_at, 'rated', NULL
FROM cms_feedback WHERE cms_question_uuid IS NOT NULL
