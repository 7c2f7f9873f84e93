SELECT (created_at + INTERVAL 3 HOUR)::DATE AS day, uuid, popularity,
       row_number() OVER (PARTITION BY day ORDER BY popularity DESC, uuid) AS num
FROM cms_question
WHERE popularity > 0
