-- uses: task_cohorts assessed_extended
SELECT cohort, assignee, day, question_uuid,
       row_number() OVER (PARTITION BY cohort, assignee, day
                          ORDER BY popularity DESC NULLS FIRST, question_uuid) AS num
FROM task_cohorts ANTI JOIN assessed_extended USING (question_uuid)
