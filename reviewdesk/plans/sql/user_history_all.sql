SELECT user_id_external,
       dense_rank() OVER (PARTITION BY user_id_external
                          ORDER BY q.created_at DESC NULLS FIRST, uuid) AS question_num,
       q.created_at, uuid, assignee, status, body_searchable, user_input, score_description,
       assessor_status, correctness_score
FROM cms_feedback RIGHT JOIN cms_question q ON uuid = cms_question_uuid
WHERE user_id_external IS NOT NULL
