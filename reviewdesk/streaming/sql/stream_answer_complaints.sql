SELECT DISTINCT question_uuid, assignee, s.created_at AS answered_at, f.created_at AS complained_at,
       (epoch_us(f.created_at) - epoch_us(s.created_at)) // 1000000 AS delay_seconds
FROM cms_question_status s JOIN cms_feedback f ON cms_question_uuid = question_uuid
WHERE status = 'answered' AND assignee IS NOT NULL
  AND score = 0 AND comment_group IS DISTINCT FROM 'Too late'
  AND f.created_at BETWEEN s.created_at AND s.created_at + INTERVAL 24 HOUR
