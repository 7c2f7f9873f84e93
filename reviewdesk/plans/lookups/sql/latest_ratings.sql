SELECT cms_question_uuid, max(created_at) AS created_at,
       first(score ORDER BY created_at DESC, score) AS score
FROM cms_feedback
WHERE cms_question_uuid IS NOT NULL AND created_at IS NOT NULL AND score IS NOT NULL
GROUP BY cms_question_uuid
