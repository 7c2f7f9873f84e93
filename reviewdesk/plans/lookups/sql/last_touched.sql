SELECT uuid, max(created_at) AS touched_at
FROM (SELECT uuid, created_at FROM cms_question
      UNION ALL
      SELECT question_uuid, created_at FROM cms_question_status)
WHERE uuid IN (SELECT uuid FROM cms_question)
GROUP BY uuid
