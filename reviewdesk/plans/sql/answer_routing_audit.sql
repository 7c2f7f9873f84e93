-- uses: dated_statuses newcomer_days
SELECT day,
       CASE WHEN question_uuid IS NULL OR assignee IS NULL OR day IS NULL THEN 'incomplete'
            WHEN question_uuid NOT IN (SELECT uuid FROM cms_question) THEN 'unknown_question'
            WHEN (assignee_role IN ('methodist', 'operator')) IS NOT TRUE THEN 'other_role'
            WHEN NOT own_answer THEN 'identical'
            WHEN day < DATE '2021-12-24' THEN 'before_start'
            WHEN num IS NOT NULL
                 THEN if(assignee_role = 'methodist', 'newcomer', 'operator_on_newcomer_day')
            WHEN day < DATE '2022-03-07' THEN 'history_only'
            ELSE 'regular' END AS route,
       count(*) AS row_count, count(DISTINCT question_uuid) AS questions
FROM dated_statuses LEFT JOIN newcomer_days USING (assignee, day)
WHERE status = 'answered'
GROUP BY 1, 2
