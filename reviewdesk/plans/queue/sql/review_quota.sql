-- uses: task_cohorts review_coverage sample_fraction
SELECT cohort, assignee, day, role, total_solved, assessed, percent_assessed,
       CAST(ceil(total_solved * CASE cohort WHEN 'regular' THEN greatest(fraction, 0.1)
                                            WHEN 'newcomer' THEN 0.8
                                            ELSE 1 END - 1e-9) AS BIGINT) AS need_check
FROM (SELECT DISTINCT cohort, assignee, day, role FROM task_cohorts)
JOIN review_coverage USING (cohort, assignee, day)
LEFT JOIN sample_fraction USING (assignee, day, role)
