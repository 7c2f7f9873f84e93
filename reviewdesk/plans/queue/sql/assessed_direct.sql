SELECT question_uuid
FROM cms_question_assessor_status
WHERE question_uuid IS NOT NULL
GROUP BY question_uuid
HAVING count(assessor_status) > 0
