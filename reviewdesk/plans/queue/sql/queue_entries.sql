-- uses: review_candidates review_quota negative_feedback assessed_extended
SELECT cohort AS lane, assignee, question_uuid AS uuid, num,
       CAST(if(cohort = 'newcomer', DATE '1998-12-31', day) AS TIMESTAMP) AS priority,
       percent_assessed
FROM review_candidates JOIN review_quota USING (cohort, assignee, day)
WHERE assessed + num <= need_check AND (cohort != 'regular' OR day >= DATE '2022-03-07')
UNION ALL
SELECT 'negative_feedback', 'negative feedback', uuid,
       row_number() OVER (ORDER BY created_at, uuid), TIMESTAMP '1999-12-31', 0
FROM negative_feedback
WHERE uuid NOT IN (FROM assessed_extended)
UNION ALL
SELECT 'popular', 'popular question', uuid,
       row_number() OVER (ORDER BY created_at DESC NULLS FIRST, uuid), TIMESTAMP '2032-12-31', 0
FROM cms_question
WHERE popularity > 0 AND coalesce(correctness_score, design_score) IS NULL
  AND uuid NOT IN (FROM assessed_extended)
