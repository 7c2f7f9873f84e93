SELECT *,
       CAST(created_at + INTERVAL 3 HOUR AS DATE) AS day,
       status = 'answered' AND lower(status_reason) IS DISTINCT FROM 'identical' AS own_answer
FROM cms_question_status
