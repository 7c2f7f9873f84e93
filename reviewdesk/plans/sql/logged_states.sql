SELECT question_uuid, status, assignee, created_at AS changed_at,
       min(created_at) OVER (PARTITION BY question_uuid) AS first_seen_at
FROM cms_question_status
WHERE question_uuid IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY question_uuid
    ORDER BY created_at DESC, status IN ('answered', 'failed', 'canceled') DESC, status, assignee
) = 1
