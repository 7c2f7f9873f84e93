WITH pauses AS (
    SELECT *, created_at - INTERVAL 30 MINUTE
                  > lag(created_at) OVER (PARTITION BY assignee ORDER BY created_at) AS resumes
    FROM cms_question_status
    WHERE assignee IS NOT NULL AND created_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY assignee ORDER BY created_at) AS spell
    FROM pauses)
SELECT assignee, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS events, count(*) FILTER (status = 'answered') AS answered
FROM numbered
GROUP BY assignee, spell
