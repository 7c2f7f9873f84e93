WITH asked AS (
    SELECT user_id_external AS asker, uuid, created_at,
           date_trunc('week', created_at + INTERVAL 3 HOUR)::DATE AS week
    FROM cms_question
    WHERE user_id_external IS NOT NULL AND created_at IS NOT NULL
), askers AS (
    SELECT asker, week AS first_week,
           CASE WHEN NOT EXISTS (FROM cms_question_status
                                 WHERE question_uuid = uuid AND status = 'answered') THEN 'unanswered'
                WHEN EXISTS (FROM cms_feedback
                             WHERE cms_question_uuid = uuid AND score = 0) THEN 'complained'
                ELSE 'answered' END AS experience
    FROM asked
    QUALIFY row_number() OVER (PARTITION BY asker ORDER BY created_at, uuid) = 1
)
SELECT first_week, experience, weeks.week,
       count(DISTINCT askers.asker) AS users,
       count(DISTINCT asked.asker) AS active,
       count(asked.asker) AS questions,
       active / users AS retention
FROM askers
JOIN (SELECT DISTINCT week FROM asked) weeks ON weeks.week >= first_week
LEFT JOIN asked ON asked.asker = askers.asker AND asked.week = weeks.week
GROUP BY 1, 2, 3
