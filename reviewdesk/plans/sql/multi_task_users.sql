-- uses: multi_task_questions
SELECT user_id_external, count(*) AS questions, count(note) AS multi_task,
       multi_task / questions AS share,
       count(DISTINCT (created_at + INTERVAL 3 HOUR)::DATE) FILTER (note IS NOT NULL)
           AS multi_task_days,
       max(created_at) FILTER (note IS NOT NULL) AS last_at
FROM cms_question LEFT JOIN multi_task_questions ON question_uuid = uuid
WHERE user_id_external IS NOT NULL
GROUP BY user_id_external
HAVING multi_task > 0
