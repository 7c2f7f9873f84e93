SELECT uuid,
       CASE WHEN messages IS NULL THEN 'missing'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document) != 'ARRAY' THEN 'not_array'
            WHEN json_array_length(document) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       if(verdict IN ('empty', 'ok'), json_array_length(document)::INTEGER, NULL) AS elements,
       if(verdict IN ('empty', 'ok'),
          list_count(json_extract_string(document, '$[*].text'))::INTEGER, NULL) AS texts
FROM (SELECT uuid, messages, TRY_CAST(messages AS JSON) AS document FROM cms_question)
