-- uses: message_notes
SELECT keyword, day, count(*) AS notes, count(DISTINCT uuid) AS questions,
       questions / asked AS share
FROM (
    SELECT uuid, (created_at + INTERVAL 3 HOUR)::DATE AS day,
           count(*) OVER (PARTITION BY day) AS asked
    FROM cms_question
    WHERE created_at IS NOT NULL)
JOIN message_notes ON question_uuid = uuid
JOIN unnest(['many', 'photo', 'urgent', '100%', 'task_']) k (keyword) ON contains(note, keyword)
GROUP BY keyword, day, asked
