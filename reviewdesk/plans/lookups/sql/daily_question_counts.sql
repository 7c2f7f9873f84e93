SELECT (created_at + INTERVAL 3 HOUR)::DATE AS day, user_type_external, count(*) AS questions
FROM cms_question
GROUP BY ALL
