-- uses: counted_complaints
SELECT uuid, max(created_at) AS created_at
FROM counted_complaints
WHERE attempt_uuid IN (
        SELECT attempt_uuid FROM cms_question WHERE import_type IS DISTINCT FROM 'with-answer')
  AND uuid NOT IN (
        SELECT own.uuid
        FROM cms_question own JOIN cms_question origin USING (answer_id)
        WHERE origin.import_type = 'with-answer')
GROUP BY uuid
