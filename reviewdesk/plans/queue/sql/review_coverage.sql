-- uses: task_cohorts assessed_direct
SELECT cohort, assignee, day,
       count(DISTINCT t.question_uuid) AS total_solved,
       count(DISTINCT a.question_uuid) AS assessed,
       assessed / total_solved * 100 AS percent_assessed
FROM task_cohorts t
LEFT JOIN assessed_direct a ON a.question_uuid = t.question_uuid
GROUP BY cohort, assignee, day
