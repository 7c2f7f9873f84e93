SELECT uuid, created_at, user_type_external, messages
FROM cms_question
WHERE user_id_external = '1000000007'
