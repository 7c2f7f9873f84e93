SELECT uuid AS question_uuid,
       generate_subscripts(elements, 1)::INTEGER AS position,
       lower(json_extract_string(unnest(elements), '$.text')) AS note
FROM (SELECT uuid, json_extract(TRY_CAST(messages AS JSON), '$[*]') AS elements FROM cms_question)
