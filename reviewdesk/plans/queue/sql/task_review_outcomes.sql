-- uses: task_cohorts review_candidates review_quota assessed_direct assessed_extended
SELECT cohort, assignee, day, question_uuid,
       CASE WHEN question_uuid IN (FROM assessed_direct) THEN 'reviewed'
            WHEN question_uuid IN (FROM assessed_extended) THEN 'duplicate_reviewed'
            WHEN cohort = 'regular' AND day < DATE '2022-03-07' THEN 'history_only'
            WHEN bool_or(assessed + num <= need_check) THEN 'queued'
            ELSE 'beyond_quota' END AS outcome,
       min(num) AS num, max(greatest(need_check - assessed, 0)) AS owed
FROM task_cohorts
JOIN review_quota USING (cohort, assignee, day)
LEFT JOIN review_candidates USING (cohort, assignee, day, question_uuid)
GROUP BY cohort, assignee, day, question_uuid
