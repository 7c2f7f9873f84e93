SELECT uuid, q.created_at AS asked_at,
       min(s.created_at) FILTER (s.status = 'answered') AS answered_at,
       min(s.created_at) FILTER (s.status IN ('answered', 'failed', 'canceled')) AS closed_at
FROM cms_question q
LEFT JOIN cms_question_status s ON question_uuid = uuid AND s.created_at >= q.created_at
WHERE q.created_at IS NOT NULL
GROUP BY uuid, q.created_at
