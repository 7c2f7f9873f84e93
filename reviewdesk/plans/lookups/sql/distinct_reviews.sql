SELECT DISTINCT *
FROM cms_question_assessor_status
WHERE question_uuid IS NOT NULL AND assessor_status IS NOT NULL
