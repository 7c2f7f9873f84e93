-- uses: assessed_direct
SELECT answer_id, count(DISTINCT uuid) AS questions,
       count(DISTINCT uuid) FILTER (score = 0 AND comment_group IS DISTINCT FROM 'Too late'
                                    AND f.created_at IS NOT NULL) AS complained,
       bool_or(uuid IN (FROM assessed_direct)) AS reviewed,
       max(q.created_at) AS last_asked_at
FROM cms_question q LEFT JOIN cms_feedback f ON cms_question_uuid = uuid
WHERE answer_id IS NOT NULL
GROUP BY answer_id
HAVING questions > 1
