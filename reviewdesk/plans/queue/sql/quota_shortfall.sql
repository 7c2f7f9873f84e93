-- uses: review_quota review_candidates
SELECT cohort, assignee, day, role, need_check - assessed AS owed,
       count(DISTINCT question_uuid) AS candidates, owed - candidates AS shortfall
FROM review_quota LEFT JOIN review_candidates USING (cohort, assignee, day)
GROUP BY cohort, assignee, day, role, need_check, assessed
HAVING shortfall > 0
