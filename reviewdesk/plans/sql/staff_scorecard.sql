-- uses: dated_statuses
WITH work AS (
    SELECT *, date_trunc('month', day)::DATE AS month
    FROM dated_statuses
    WHERE assignee IS NOT NULL AND day IS NOT NULL
      AND question_uuid IN (SELECT uuid FROM cms_question)),
volume AS (
    SELECT assignee, month, count(DISTINCT day) AS active_days,
           count(DISTINCT question_uuid) FILTER (status = 'answered') AS answered,
           count(DISTINCT question_uuid) FILTER (status = 'failed') AS failed,
           count(DISTINCT question_uuid) FILTER (status = 'canceled') AS canceled
    FROM work
    GROUP BY assignee, month),
quality AS (
    SELECT w.assignee, month,
           avg(correctness_score) AS mean_correctness, avg(design_score) AS mean_design,
           count(*) FILTER (uuid IN (SELECT cms_question_uuid FROM cms_feedback WHERE score = 0))
               AS complained
    FROM (SELECT DISTINCT assignee, month, question_uuid FROM work WHERE status = 'answered') w
    JOIN cms_question ON uuid = question_uuid
    GROUP BY w.assignee, month)
SELECT * REPLACE (coalesce(complained, 0) AS complained)
FROM volume LEFT JOIN quality USING (assignee, month)
