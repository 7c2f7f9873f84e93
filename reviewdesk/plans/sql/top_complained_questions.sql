-- uses: assessed_direct
SELECT week, row_number() OVER (PARTITION BY week ORDER BY complaints DESC, question_uuid) AS num,
       question_uuid, complaints, question_uuid IN (FROM assessed_direct) AS reviewed
FROM (
    SELECT date_trunc('week', created_at + INTERVAL 3 HOUR)::DATE AS week,
           cms_question_uuid AS question_uuid, count(DISTINCT created_at) AS complaints
    FROM cms_feedback
    WHERE score = 0 AND comment_group IS DISTINCT FROM 'Too late'
      AND cms_question_uuid IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL)
QUALIFY num <= 10
