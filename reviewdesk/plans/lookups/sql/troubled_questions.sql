SELECT question_uuid FROM cms_question_status WHERE status = 'returned'
UNION
SELECT question_uuid FROM cms_question_assessor_status WHERE assessor_status = 'rejected'
UNION
SELECT cms_question_uuid FROM cms_feedback WHERE score = 0
EXCEPT
SELECT NULL
