-- uses: dated_statuses
SELECT DISTINCT * EXCLUDE (own_answer)
FROM dated_statuses
WHERE question_uuid IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL
