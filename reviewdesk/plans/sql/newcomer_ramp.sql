-- uses: dated_statuses methodist_days
SELECT num AS day_num, count(DISTINCT assignee) AS methodists, count(uuid) AS answers,
       count(correctness_score) AS scored,
       0.7 * avg(100 - correctness_score)
           + 0.3 * avg(100 - design_score) FILTER (correctness_score IS NOT NULL) AS mistake
FROM methodist_days
LEFT JOIN (
    SELECT DISTINCT s.assignee, day, uuid, correctness_score, design_score
    FROM dated_statuses s JOIN cms_question ON uuid = question_uuid
    WHERE own_answer AND assignee_role = 'methodist') USING (assignee, day)
GROUP BY num
