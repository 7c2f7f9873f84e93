SELECT DISTINCT cms_question_uuid AS question_uuid, created_at AS complained_at,
       created_at + INTERVAL 2 DAY AS reply_by, created_at + INTERVAL 51 HOUR AS reply_by_local
FROM cms_feedback
WHERE score = 0 AND cms_question_uuid IS NOT NULL AND created_at IS NOT NULL
