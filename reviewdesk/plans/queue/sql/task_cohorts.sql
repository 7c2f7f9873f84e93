-- uses: dated_statuses newcomer_days
SELECT DISTINCT
       CASE WHEN own_answer AND n.num IS NULL AND assignee_role IN ('methodist', 'operator')
                 THEN 'regular'
            WHEN assignee_role IS DISTINCT FROM 'methodist' THEN NULL
            WHEN own_answer THEN 'newcomer'
            WHEN s.status = 'failed' THEN 'failed'
            WHEN s.status = 'canceled' AND s.day >= DATE '2022-03-01' THEN 'canceled'
       END AS cohort,
       s.assignee, s.day, assignee_role AS role, question_uuid,
       popularity, correctness_score, design_score
FROM dated_statuses s
LEFT JOIN newcomer_days n USING (assignee, day)
JOIN cms_question q ON q.uuid = s.question_uuid
WHERE s.assignee IS NOT NULL AND s.day >= DATE '2021-12-24' AND cohort IS NOT NULL
