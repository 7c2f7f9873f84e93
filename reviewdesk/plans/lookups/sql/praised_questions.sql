SELECT DISTINCT uuid, answer_id
FROM cms_question JOIN cms_feedback ON cms_question_uuid = uuid
WHERE score = 1
