SELECT cms_question_uuid AS question_uuid, f.created_at AS complained_at,
       assignee, s.created_at AS answered_at,
       (epoch_us(f.created_at) - epoch_us(s.created_at)) // 1000000 AS delay_seconds
FROM cms_feedback f
LEFT JOIN (FROM cms_question_status WHERE status = 'answered') s
       ON s.question_uuid = cms_question_uuid AND s.created_at <= f.created_at
WHERE score = 0 AND cms_question_uuid IS NOT NULL AND f.created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cms_question_uuid, f.created_at
                           ORDER BY s.created_at DESC, assignee) = 1
