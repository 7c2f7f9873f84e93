SELECT uuid, body_searchable, '' AS correctness, '' AS design
FROM cms_question
WHERE status = 'answered' AND correctness_score IS NULL
