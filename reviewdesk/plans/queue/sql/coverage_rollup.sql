-- uses: review_coverage
SELECT level,
       if(depth >= 1, cohort, NULL) AS cohort,
       if(depth >= 2, date_trunc('month', day)::DATE, NULL) AS month,
       if(depth >= 3, assignee, NULL) AS assignee,
       sum(total_solved)::BIGINT AS total_solved,
       sum(assessed)::BIGINT AS assessed,
       sum(assessed) / sum(total_solved) * 100 AS percent_assessed,
       count(*) FILTER (assessed = 0) AS unreviewed_days
FROM review_coverage,
     (VALUES ('all', 0), ('cohort', 1), ('month', 2), ('assignee', 3)) levels (level, depth)
GROUP BY 1, 2, 3, 4
