SELECT DISTINCT comment_group, 'https://cms.example/question/' || cms_question_uuid AS link
FROM cms_feedback
WHERE score = 0 AND cms_question_uuid IS NOT NULL
