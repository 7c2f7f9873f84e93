-- uses: sample_fraction task_cohorts
-- Nine decimals put a difference that is exactly the margin back on it.
SELECT role,
       CASE WHEN mistake IS NULL THEN 'unknown'
            WHEN role = 'operator' THEN if(mistake < 10, 'below_10', 'from_10')
            WHEN mistake > 16 THEN 'above_16'
            WHEN mistake > 11 THEN 'to_16'
            WHEN mistake > 6 THEN 'to_11'
            ELSE 'to_6' END AS tier,
       count(*) AS workdays,
       count(actual) AS measured,
       avg(100 * future_percent) FILTER (actual IS NOT NULL) AS mean_expected,
       avg(actual) AS mean_actual,
       count(*) FILTER (round(actual - 100 * future_percent, 9) > 4) AS worse,
       count(*) FILTER (round(actual - 100 * future_percent, 9) < -4) AS better
FROM sample_fraction
LEFT JOIN (
    SELECT assignee, day, role,
           0.7 * avg(100 - correctness_score) + 0.3 * avg(100 - design_score) AS actual
    FROM task_cohorts
    WHERE cohort = 'regular' AND correctness_score IS NOT NULL
    GROUP BY assignee, day, role
) USING (assignee, day, role)
GROUP BY role, tier
