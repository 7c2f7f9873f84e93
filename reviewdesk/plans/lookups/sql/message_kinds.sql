SELECT element ->> '$.kind' AS kind, count(*) AS elements, count(DISTINCT uuid) AS questions
FROM (SELECT uuid, unnest(TRY_CAST(messages AS JSON) -> '$[*]') AS element FROM cms_question)
GROUP BY kind
