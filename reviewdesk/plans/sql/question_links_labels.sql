SELECT uuid,
       'https://cms.example/question/' || uuid AS link,
       CASE user_type_external
            WHEN 'chat' THEN 'https://chat.example/' || user_id_external
            WHEN 'app' THEN 'https://cms.example/sessions?user=' || user_id_external
            ELSE '-' END AS user_link,
       CASE WHEN correctness_score + design_score = 200 THEN 'checked'
            WHEN correctness_score + design_score > 0 THEN 'edited'
            ELSE '-' END AS assessing
FROM cms_question
