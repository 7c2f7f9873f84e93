-- uses: task_cohorts
-- Twelve decimals put a value that is exactly on a tier's limit back on it.
SELECT d.assignee, d.day, d.role,
       count(DISTINCT h.question_uuid) AS qty_solved,
       round(0.7 * avg(100 - h.correctness_score)
             + 0.3 * avg(100 - h.design_score) FILTER (h.correctness_score IS NOT NULL),
             12) AS mistake
FROM (SELECT DISTINCT assignee, day, role FROM task_cohorts WHERE cohort = 'regular') d
LEFT JOIN (FROM task_cohorts WHERE cohort = 'regular') h
       ON h.assignee = d.assignee AND h.day >= d.day - 15 AND h.day < d.day
GROUP BY d.assignee, d.day, d.role
