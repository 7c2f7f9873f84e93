SELECT DISTINCT created_at, cms_question_uuid, user_input
FROM cms_feedback
WHERE score = 0 AND length(user_input) > 0
ORDER BY created_at DESC NULLS FIRST, cms_question_uuid NULLS FIRST, user_input
