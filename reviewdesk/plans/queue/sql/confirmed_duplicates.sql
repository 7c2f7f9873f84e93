SELECT query_question_uuid, document_question_uuid
FROM cms_job_duplicate
WHERE relevance = 1 AND (vote_order = 1 OR vote_order IS NULL)
  AND query_question_uuid IS NOT NULL AND document_question_uuid IS NOT NULL
EXCEPT
SELECT query_question_uuid, document_question_uuid
FROM cms_job_duplicate
WHERE relevance = 0 AND vote_order > 1
